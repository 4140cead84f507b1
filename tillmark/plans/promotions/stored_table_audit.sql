-- uses: sales_with_promotions, alert_ingest, sales_promo_alert_table, promo_alert_effect
SELECT stage, week_end, count(*) AS row_count, count(DISTINCT sku_id) AS sku_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'matched' AS stage, week_end, sku_id, amount FROM sales_with_promotions
    UNION ALL SELECT 'alerts', alert_week, sku_id, NULL FROM alert_ingest
    UNION ALL SELECT 'combined', week_end, sku_id, amount FROM sales_promo_alert_table
    UNION ALL SELECT 'weekly', week_end, sku_id, amount FROM promo_alert_effect
)
WHERE week_end BETWEEN DATE '2021-12-12' AND DATE '2022-12-18'
GROUP BY stage, week_end
