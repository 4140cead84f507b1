SELECT description, sku_id, created_date, count(DISTINCT sku_id) OVER (PARTITION BY description) AS sku_count
FROM products
QUALIFY rank() OVER (PARTITION BY description ORDER BY created_date DESC) = 1
