SELECT sku_id, sum(units)::BIGINT AS this_year_units, sum(ly_units)::BIGINT AS last_year_units,
       this_year_units - last_year_units AS unit_change,
       if(last_year_units = 0, 0, unit_change / last_year_units) AS growth
FROM daily_sales
WHERE sale_date BETWEEN DATE '2020-02-01' AND DATE '2020-11-30'
GROUP BY sku_id
