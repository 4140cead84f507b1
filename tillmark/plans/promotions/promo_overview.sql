-- uses: sales_with_promotions
WITH totals AS (
    SELECT count(*) AS row_count, count(DISTINCT sku_id) AS sku_count, count(DISTINCT store_id) AS store_count,
           count(*) FILTER (promo_flag = 1) AS promoted_rows,
           count(DISTINCT sku_id) FILTER (promo_flag = 1) AS promoted_skus,
           promoted_rows / nullif(row_count, 0) AS promoted_share,
           avg(markdown_pct) FILTER (promo_flag = 1) AS mean_markdown_pct
    FROM sales_with_promotions
), mixed AS (
    SELECT sku_id FROM sales_with_promotions GROUP BY sku_id HAVING count(DISTINCT promo_flag) = 2
)
SELECT *, mixed_skus / nullif(sku_count, 0) AS mixed_share
FROM (SELECT *, (SELECT count(*) FROM mixed) AS mixed_skus FROM totals)
