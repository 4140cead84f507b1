-- uses: decoded_documents
-- Every alert of every readable document, with a text that is the same for equal alerts.
WITH entries AS (
    SELECT *, unnest(alerts) AS alert FROM decoded_documents WHERE status = 'ok'
), merged AS (
    SELECT alert_week AS document_week, user_id AS document_user,
           map_concat(MAP {'alert_week': to_json(alert_week), 'user_id': to_json(user_id),
                           'notification_count': to_json(notification_count)},
                      alert::MAP(VARCHAR, JSON)) AS field
    FROM entries
)
SELECT document_week, document_user,
       CASE WHEN regexp_full_match(field['alert_week'], '"\d{4}-\d\d-\d\d"')
            THEN TRY_CAST(field['alert_week'] ->> '$' AS DATE) END AS alert_week,
       CASE WHEN json_type(field['user_id']) = 'VARCHAR' THEN field['user_id'] ->> '$' END AS user_id,
       CASE WHEN regexp_full_match(field['notification_count'], '-?\d+')
            THEN TRY_CAST(field['notification_count'] ->> '$' AS INT) END AS notification_count,
       CASE WHEN regexp_full_match(field['sku_id'], '-?\d+|"\d+"')
            THEN TRY_CAST(field['sku_id'] ->> '$' AS BIGINT) END AS sku_id,
       CASE WHEN regexp_matches(field['deviation_pct'], '^-?\d')
            THEN TRY_CAST(field['deviation_pct'] ->> '$' AS DOUBLE) END AS deviation_pct,
       list_sort(list_transform(map_entries(field), lambda entry:
           entry.key || ':' || regexp_replace(coalesce(entry.value::VARCHAR, 'null'), '\.0+$', ''))) AS content
FROM merged
