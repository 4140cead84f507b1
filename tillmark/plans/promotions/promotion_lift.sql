-- uses: sales_with_promotions
WITH baselines AS (
    SELECT sku_id, store_id, avg(amount) AS baseline FROM sales_with_promotions WHERE promo_flag = 0 GROUP BY ALL
)
SELECT promo_id, count(*) AS promoted_rows, count(baseline) AS compared_rows,
       (sum(amount) FILTER (baseline IS NOT NULL))::DECIMAL(28, 2) AS promo_amount,
       sum(baseline) AS baseline_amount,
       CASE WHEN baseline_amount > 1e-9 THEN promo_amount / baseline_amount END AS lift
FROM sales_with_promotions LEFT JOIN baselines USING (sku_id, store_id)
WHERE promo_id IS NOT NULL AND amount IS NOT NULL
GROUP BY promo_id
