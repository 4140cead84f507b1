-- uses: hierarchy_levels
WITH paths (hierarchy, ids) AS (
    SELECT 'product', [sku_id, sub_subclass_id, subclass_id, category_id, class_id, merch_dept_id, dept_id]
    FROM products
    UNION ALL SELECT 'store', [store_id, market_id, district_id, region_id, division_id] FROM stores
    UNION ALL SELECT 'vendor', [vendor_id, parent_id] FROM vendor_users
), links AS (
    SELECT DISTINCT hierarchy, low.level_name, ids[low.level_no] AS member_id,
           high.level_name AS parent_level, ids[high.level_no] AS parent_id
    FROM paths JOIN hierarchy_levels low USING (hierarchy) JOIN hierarchy_levels high USING (hierarchy)
    WHERE high.level_no = low.level_no + 1
)
SELECT *, count(*) OVER (PARTITION BY hierarchy, level_name, member_id) AS parents
FROM links
WHERE member_id IS NOT NULL AND parent_id IS NOT NULL
