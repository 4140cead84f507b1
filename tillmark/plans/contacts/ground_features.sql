-- uses: contact_rows, tracking_lag_features
SELECT contact_id, contact, COLUMNS('^(speed|distance|direction|orientation|acceleration|sa)(_d1|_d2)?$')
FROM contact_rows r
LEFT JOIN tracking_lag_features t ON t.play = r.play AND t.step = r.step AND t.entity_id = r.entity_1
WHERE kind = 'ground'
