-- uses: contact_distance_scores
WITH cells AS (
    SELECT cutoff::DECIMAL(3, 2) AS cutoff,
           count(*) FILTER (contact = 1 AND score > cutoff) AS tp,
           count(*) FILTER (contact = 0 AND score > cutoff) AS fp,
           count(*) FILTER (contact = 1 AND score <= cutoff) AS fn,
           count(*) FILTER (contact = 0 AND score <= cutoff) AS tn
    FROM (VALUES (0.5), (0.35)) cutoffs (cutoff) LEFT JOIN contact_distance_scores ON contact IS NOT NULL
    GROUP BY cutoff
)
SELECT *, coalesce((tp::HUGEINT * tn - fp::HUGEINT * fn)
                   / nullif(sqrt((tp + fp)::HUGEINT * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
FROM cells
