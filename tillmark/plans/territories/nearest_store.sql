WITH open_stores AS (
    FROM stores WHERE isfinite(lon) AND isfinite(lat) AND status_division <> 'CLOSED STORES'
)
SELECT DISTINCT ON (tract_id) tract_id, store_id,
       2 * 6371008.8 * asin(sqrt(
           sin(radians(s.lat - t.lat) / 2) ** 2
           + cos(radians(t.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - t.lon) / 2) ** 2)) AS distance_m
FROM tracts t LEFT JOIN open_stores s ON isfinite(t.lon) AND isfinite(t.lat)
ORDER BY tract_id, distance_m, store_id
