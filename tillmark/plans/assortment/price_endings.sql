SELECT sku_id, store_id, run_ts, p AS proposed_price,
       (CASE WHEN c < 100 THEN (SELECT approved_price FROM price_ladder WHERE price = c)
             WHEN c = 100 THEN p
             ELSE floor(p) - if(floor(c) % 10 < 4, floor(p) % 10 + 1, 0) END)::DECIMAL(20, 4) AS price_down,
       (CASE WHEN c < 100 THEN (SELECT min(approved_price) FROM (SELECT DISTINCT approved_price FROM price_ladder)
                                WHERE approved_price >= p)
             WHEN c = 100 THEN p
             ELSE ceil(p) + if(ceil(c) % 10 < 4, 4 - ceil(p) % 10, 0) END)::DECIMAL(20, 4) AS price_up
FROM (SELECT sku_id, store_id, run_ts, proposed_price AS p, round(proposed_price, 2) AS c FROM assortment)
