-- uses: sales_with_promotions, sales_promo_alert_table, promo_alert_effect
WITH source AS (
    SELECT sku_id, count(*) AS source_rows, sum(amount) AS source_amount, count(*) FILTER (valid) AS valid_rows,
           count(DISTINCT (sale_date, store_id)) FILTER (valid) AS valid_days
    FROM (SELECT *, amount IS NOT NULL OR return_amount <> 0 AS valid FROM daily_sales)
    WHERE sale_date > DATE '2022-01-01'
    GROUP BY sku_id
), matched AS (
    SELECT sku_id, count(*) AS n, sum(amount) AS amount FROM sales_with_promotions GROUP BY sku_id
), combined AS (
    SELECT sku_id, count(*) AS n FROM sales_promo_alert_table GROUP BY sku_id
), weekly AS (
    SELECT sku_id, sum(amount) AS amount FROM promo_alert_effect GROUP BY sku_id
)
SELECT s.sku_id, source_rows, valid_rows, valid_rows - valid_days AS collapsed_rows,
       valid_days - coalesce(m.n, 0) AS deleted_rows, coalesce(m.n, 0) AS matched_rows,
       coalesce(c.n, 0) AS combined_rows, source_amount::DECIMAL(28, 2) AS source_amount,
       m.amount::DECIMAL(28, 2) AS matched_amount, w.amount::DECIMAL(28, 2) AS weekly_amount,
       combined_rows = matched_rows AND w.amount IS NOT DISTINCT FROM m.amount AS consistent
FROM source s
LEFT JOIN matched m ON m.sku_id IS NOT DISTINCT FROM s.sku_id
LEFT JOIN combined c ON c.sku_id IS NOT DISTINCT FROM s.sku_id
LEFT JOIN weekly w ON w.sku_id IS NOT DISTINCT FROM s.sku_id
