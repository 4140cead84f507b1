-- uses: contact_rows
SELECT *
FROM (
    SELECT contact_id, 1 AS player_no, play, step, entity_1 AS entity_id FROM contact_rows WHERE kind <> 'invalid'
    UNION ALL
    SELECT contact_id, 2, play, step, entity_2 FROM contact_rows WHERE kind = 'pair'
) ANTI JOIN tracking USING (play, step, entity_id)
