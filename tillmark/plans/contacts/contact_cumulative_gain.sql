-- uses: contact_distance_scores
SELECT DISTINCT score, count(*) OVER taken AS rows_taken, count(*) OVER taken / count(*) OVER () AS row_share,
       sum(contact) OVER taken / nullif(sum(contact) OVER (), 0) AS contact_gain,
       sum(1 - contact) OVER taken / nullif(sum(1 - contact) OVER (), 0) AS no_contact_gain
FROM contact_distance_scores
WHERE contact IS NOT NULL
WINDOW taken AS (ORDER BY score DESC)
