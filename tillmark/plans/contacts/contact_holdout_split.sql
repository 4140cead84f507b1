-- uses: contact_rows
SELECT contact_id, kind, contact,
       if(('0x' || md5('0:' || contact_id)[:8])::BIGINT < 858993459, 'test', 'train') AS split
FROM contact_rows
WHERE row_set = 'labelled' AND kind <> 'invalid'
