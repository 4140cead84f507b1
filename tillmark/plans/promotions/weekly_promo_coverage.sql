-- uses: sales_with_promotions
SELECT sku_id, week_end, count(DISTINCT promo_id) AS distinct_promos, count(DISTINCT store_id) AS total_stores,
       nullif(count(DISTINCT store_id) FILTER (promo_flag = 1), 0) AS promoted_stores,
       promoted_stores / total_stores AS promo_store_ratio
FROM sales_with_promotions
WHERE sku_id IS NOT NULL
GROUP BY sku_id, week_end
