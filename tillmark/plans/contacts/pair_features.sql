-- uses: contact_rows, tracking_lag_features
SELECT contact_id, contact, COLUMNS('^p[12]_(speed|distance|direction|orientation|acceleration|sa)(_d1|_d2)?$'),
       sqrt((p1_x - p2_x) ** 2 + (p1_y - p2_y) ** 2) AS dist,
       sqrt((p1_x_lag1 - p2_x_lag1) ** 2 + (p1_y_lag1 - p2_y_lag1) ** 2) AS dist_lag1,
       sqrt((p1_x_lag2 - p2_x_lag2) ** 2 + (p1_y_lag2 - p2_y_lag2) ** 2) AS dist_lag2,
       dist - dist_lag1 AS dist_d1, dist_lag1 - dist_lag2 AS dist_d2
FROM contact_rows
LEFT JOIN (SELECT COLUMNS('(.*)') AS 'p1_\1' FROM tracking_lag_features)
       ON p1_play = play AND p1_step = step AND p1_entity_id = entity_1
LEFT JOIN (SELECT COLUMNS('(.*)') AS 'p2_\1' FROM tracking_lag_features)
       ON p2_play = play AND p2_step = step AND p2_entity_id = entity_2
WHERE kind = 'pair'
