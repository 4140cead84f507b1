-- uses: latest_product_versions
SELECT category_id, category_name, sum(amount)::DECIMAL(28, 2) AS this_year_sales,
       sum(ly_amount)::DECIMAL(28, 2) AS last_year_sales,
       if(last_year_sales = 0, 0, (this_year_sales - last_year_sales) / last_year_sales::DOUBLE) AS growth
FROM daily_sales LEFT JOIN latest_product_versions USING (sku_id)
WHERE sale_date BETWEEN DATE '2020-02-01' AND DATE '2020-11-30'
GROUP BY category_id, category_name
