-- uses: contact_distance_scores
WITH classes AS (
    SELECT label::VARCHAR AS class_name,
           coalesce(avg((contact = label)::INT) FILTER (predicted = label), 0) AS p,
           coalesce(avg((predicted = label)::INT) FILTER (contact = label), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           count(*) FILTER (contact = label) AS n
    FROM (VALUES (0), (1)) labels (label) LEFT JOIN contact_distance_scores ON contact IS NOT NULL
    GROUP BY label
), lines (class_name, p, r, f, n) AS (
    FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes
    UNION ALL SELECT 'weighted avg', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
                     sum(f * n) / greatest(sum(n), 1), sum(n) FROM classes
)
SELECT class_name, p AS precision_score, r AS recall_score, f AS f1_score, n::BIGINT AS support,
       (SELECT coalesce(avg((contact = predicted)::INT), 0) FROM contact_distance_scores) AS accuracy
FROM lines
