-- uses: nearest_store
WITH RECURSIVE owned AS (
    SELECT tract_id, office_id, shapes FROM tracts JOIN nearest_store USING (tract_id) LEFT JOIN stores USING (store_id)
), rings AS (
    SELECT tract_id, office_id, unnest(shape.rings) AS ring
    FROM (SELECT *, unnest(shapes) AS shape FROM owned)
    WHERE shape.dim = 2
), edges AS (
    SELECT DISTINCT tract_id, office_id, list_sort([a, b]) AS edge
    FROM (SELECT *, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
    WHERE isfinite(a.lon + a.lat + b.lon + b.lat) AND a <> b
), links AS (
    SELECT DISTINCT a.tract_id AS one, b.tract_id AS other FROM edges a JOIN edges b USING (office_id, edge)
), reachable (tract_id, member) AS (
    SELECT tract_id, tract_id FROM owned
    UNION
    SELECT tract_id, other FROM reachable JOIN links ON one = member
)
SELECT tract_id, office_id, min(member) AS area_id, count(*) AS area_tracts
FROM owned JOIN reachable USING (tract_id)
GROUP BY tract_id, office_id
