-- uses: document_alerts
SELECT alert_week, user_id, notification_count, sku_id, deviation_pct
FROM (SELECT DISTINCT * EXCLUDE (document_week, document_user) FROM document_alerts)
