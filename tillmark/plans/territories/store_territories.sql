-- uses: nearest_store, office_market_lists
SELECT tract_id, o.*,
       list_transform(list_filter(shapes, lambda shape: shape.dim = 2), lambda shape: shape.rings) AS outline
FROM tracts
JOIN nearest_store USING (tract_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN office_market_lists o ON o.office_id = stores.office_id
