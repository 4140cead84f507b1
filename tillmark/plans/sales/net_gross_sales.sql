SELECT period, sum(amount)::DECIMAL(28, 2) AS net_sales,
       sum(amount - return_amount)::DECIMAL(28, 2) AS gross_sales
FROM (VALUES ('previous_month'), ('month_number')) periods (period)
LEFT JOIN daily_sales ON month(sale_date) = 11 AND (period = 'month_number' OR year(sale_date) = 2022)
GROUP BY period
