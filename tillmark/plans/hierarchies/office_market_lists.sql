SELECT office_id, 'Division2' AS parent_level, division_name AS parent_value, 'Buying_Office' AS current_level,
       office_name AS current_value, 'Market' AS child_level,
       to_json(list_sort(list_distinct(list(market_name))))::VARCHAR AS children
FROM stores
GROUP BY office_id, division_name, office_name
