-- uses: alert_flatten
SELECT alert_week, user_id, sku_id, count(*) AS row_count, count(DISTINCT deviation_pct) AS distinct_deviations
FROM alert_flatten
GROUP BY ALL
