WITH RECURSIVE named AS (
    SELECT DISTINCT sku_id, description FROM products WHERE description NOT IN ('', 'n/a', 'N/A', 'NA')
), links AS (
    SELECT DISTINCT a.sku_id AS one, b.sku_id AS other FROM named a JOIN named b USING (description)
), reachable (sku_id, member) AS (
    SELECT sku_id, sku_id FROM products
    UNION
    SELECT sku_id, other FROM reachable JOIN links ON one = member
), grouped AS (
    SELECT sku_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY sku_id
)
SELECT DISTINCT sku_id, group_id, group_size,
       first(sku_id) OVER (PARTITION BY group_id ORDER BY created_date DESC, sku_id) AS current_sku_id
FROM grouped JOIN products USING (sku_id)
