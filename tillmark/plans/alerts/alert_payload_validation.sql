-- uses: decoded_documents
SELECT alert_week, user_id, status,
       CASE WHEN status = 'ok' THEN notification_count END AS notification_count,
       CASE WHEN status = 'ok' THEN len(alerts)::INT END AS alert_count
FROM decoded_documents
