-- uses: sales_promo_alert_table
WITH weeks AS (
    SELECT sku_id, week_end, sum(amount)::DECIMAL(28, 2) AS amount,
           sum(return_amount)::DECIMAL(28, 2) AS return_amount, total_stores, promoted_stores,
           promo_store_ratio, alert_flag, max(promo_flag) AS promo_flag, correlation
    FROM sales_promo_alert_table
    GROUP BY ALL
)
SELECT *,
       ['NO PROMO ALERT', 'ALERT', 'PROMO', 'PROMO ALERT'][1 + coalesce(alert_flag, 0) + 2 * promo_flag]
           AS week_class,
       (promo_flag * amount)::DECIMAL(28, 2) AS promo_sales,
       (alert_flag * amount)::DECIMAL(28, 2) AS alert_sales
FROM weeks
