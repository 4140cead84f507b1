-- uses: document_alerts, alert_document_download
SELECT alert_week, user_id, notification_count, sku_id, deviation_pct
FROM (
    SELECT DISTINCT a.* EXCLUDE (document_week, document_user)
    FROM document_alerts a
    JOIN alert_document_download d ON d.alert_week = a.document_week AND d.user_id = a.document_user
)
