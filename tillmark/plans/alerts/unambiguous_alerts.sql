-- uses: alert_ingest
WITH conflicts AS (
    SELECT sku_id FROM alert_ingest GROUP BY sku_id, alert_week HAVING count(DISTINCT deviation_pct) > 1
)
SELECT * FROM alert_ingest WHERE sku_id NOT IN (FROM conflicts)
