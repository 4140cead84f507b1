-- Python literals become JSON token by token. That covers what Python prints for dicts, lists, numbers and
-- text, which is less than all the notations that the jobs accept.
WITH tokenized AS (
    SELECT *, regexp_extract_all(payload, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\w+|.$$) AS tokens
    FROM (SELECT DISTINCT * FROM alert_documents)
), rewritten AS (
    SELECT alert_week, user_id, payload, array_to_string(list_transform(tokens, lambda token: CASE
        WHEN token IN ('True', 'False') THEN lower(token)
        WHEN token = 'None' THEN 'null'
        WHEN token LIKE '''%''' THEN '"' || array_to_string(list_transform(
            regexp_extract_all(token[2:-2], $$(?s)\\.|"|[^\\"]+$$),
            lambda part: CASE part WHEN '"' THEN '\"' WHEN '\''' THEN '''' WHEN '\x' THEN '\u00' ELSE part END
        ), '') || '"'
        ELSE token END), '') AS text
    FROM tokenized
), bodies AS (
    SELECT *, TRY_CAST(text AS JSON) AS body FROM rewritten
)
SELECT alert_week, user_id, json_extract(body, '$.sales_alert[*]') AS alerts,
       TRY_CAST(body ->> 'notification_count' AS INT) AS notification_count,
       CASE WHEN coalesce(payload, '') IN ('', '{}') THEN 'empty'
            WHEN json_type(body, '$.notification_count') LIKE '%BIGINT' AND notification_count IS NOT NULL
                 AND json_type(body, '$.sales_alert') = 'ARRAY'
                 AND len(list_filter(alerts, lambda alert: json_type(alert) <> 'OBJECT')) = 0 THEN 'ok'
            ELSE 'rejected' END AS status
FROM bodies
