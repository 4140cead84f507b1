WITH pieces AS (
    SELECT *, string_split(contact_id, '_') AS piece FROM contact_labels
), keyed AS (
    SELECT contact_id, contact, piece,
           CASE WHEN contact IS NOT NULL THEN step
                WHEN regexp_full_match(piece[3], '-?[0-9]{1,9}') THEN piece[3]::INT END AS step,
           if(contact IS NULL, piece[4], entity_1) AS entity_1,
           if(contact IS NULL, piece[5], entity_2) AS entity_2
    FROM pieces
), valid AS (
    SELECT contact_id, if(entity_2 = 'G', 'ground', 'pair') AS kind, piece[1] || '_' || piece[2] AS play,
           step, entity_1, entity_2
    FROM keyed
    WHERE len(piece) = 5 AND NOT list_contains(piece, '') AND coalesce(contact, 0) IN (0, 1)
      AND step IS NOT NULL AND entity_1 IS NOT NULL AND entity_2 IS NOT NULL
)
SELECT contact_id, if(contact IS NULL, 'template', 'labelled') AS row_set, coalesce(kind, 'invalid') AS kind,
       play, valid.step, valid.entity_1, valid.entity_2, contact
FROM contact_labels LEFT JOIN valid USING (contact_id)
