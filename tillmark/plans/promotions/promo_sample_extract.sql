-- uses: sales_with_promotions
WITH drawn AS (
    SELECT sku_id, (row_number() OVER (ORDER BY md5('0:' || sku_id), sku_id))::INT AS draw_rank
    FROM (SELECT DISTINCT sku_id FROM sales_with_promotions WHERE sku_id IS NOT NULL)
)
SELECT sale_date, sku_id, store_id, draw_rank, amount, units, promo_id, markdown_pct
FROM sales_with_promotions JOIN drawn USING (sku_id)
WHERE draw_rank <= 50000
