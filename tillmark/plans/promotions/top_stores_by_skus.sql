-- uses: sales_with_promotions
SELECT *, (row_number() OVER (ORDER BY sku_count DESC, store_id))::INT AS place
FROM (SELECT store_id, count(DISTINCT sku_id) AS sku_count FROM sales_with_promotions GROUP BY store_id)
WHERE store_id IS NOT NULL
QUALIFY place <= 10
