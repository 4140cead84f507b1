SELECT parent_id, parent_name, sum(amount)::DECIMAL(28, 2) AS net_sales,
       sum(amount - return_amount)::DECIMAL(28, 2) AS gross_sales,
       (rank() OVER (ORDER BY sum(amount) DESC))::INT AS sales_rank
FROM daily_sales
LEFT JOIN (SELECT DISTINCT parent_id, parent_name, vendor_id, vendor_name FROM vendor_users) USING (vendor_id)
WHERE year(sale_date) = 2020
GROUP BY parent_id, parent_name
