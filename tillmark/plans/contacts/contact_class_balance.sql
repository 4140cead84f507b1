-- uses: contact_rows
SELECT subset, contact, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY subset) AS row_share
FROM (
    SELECT contact, unnest(['all', kind, CASE WHEN step IN (0, 1) THEN 'first_steps' END]) AS subset
    FROM contact_rows
    WHERE row_set = 'labelled' AND kind <> 'invalid'
)
WHERE subset IS NOT NULL
GROUP BY subset, contact
