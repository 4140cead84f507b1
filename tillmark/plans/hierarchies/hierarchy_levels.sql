WITH levels AS (
    SELECT hierarchy, generate_subscripts(names, 1)::INT AS level_no, unnest(names) AS level_name
    FROM (VALUES
        ('product', ['sku_id', 'sub_subclass_id', 'subclass_id', 'category_id', 'class_id', 'merch_dept_id',
                     'dept_id']),
        ('store', ['store_id', 'market_id', 'district_id', 'region_id', 'division_id']),
        ('vendor', ['vendor_id', 'parent_id'])) t (hierarchy, names)
), paths (hierarchy, ids) AS (
    SELECT 'product', [sku_id, sub_subclass_id, subclass_id, category_id, class_id, merch_dept_id, dept_id]
    FROM products
    UNION ALL SELECT 'store', [store_id, market_id, district_id, region_id, division_id] FROM stores
    UNION ALL SELECT 'vendor', [vendor_id, parent_id] FROM vendor_users
)
SELECT hierarchy, level_no, level_name, count(DISTINCT ids[level_no]) AS members,
       count(ids) - count(ids[level_no]) AS null_rows
FROM levels LEFT JOIN paths USING (hierarchy)
GROUP BY hierarchy, level_no, level_name
