-- uses: decoded_documents
WITH entries AS (
    SELECT alert_week, user_id, unnest(alerts) AS alert FROM decoded_documents WHERE status = 'ok'
)
SELECT entry.key AS alert_key, count(*) AS alert_count,
       count(*) FILTER (json_type(entry.value) <> 'NULL') AS filled_count,
       count(DISTINCT (alert_week, user_id)) AS document_count,
       count(*) / (SELECT count(*) FROM entries) AS alert_share
FROM (SELECT *, unnest(map_entries(alert::MAP(VARCHAR, JSON))) AS entry FROM entries)
GROUP BY entry.key
