SELECT *, row_number() OVER (ORDER BY vendor_count DESC, parent_id, parent_name) = 1 AS is_largest
FROM (SELECT parent_id, parent_name, count(DISTINCT vendor_id) AS vendor_count FROM vendor_users GROUP BY ALL)
