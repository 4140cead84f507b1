SELECT sku_id, description, created_date, category_id, category_name,
       count(*) OVER (PARTITION BY sku_id) AS latest_rows,
       count(DISTINCT category_id) OVER (PARTITION BY sku_id) AS latest_categories
FROM (FROM products QUALIFY rank() OVER (PARTITION BY sku_id ORDER BY created_date DESC) = 1)
