SELECT * FROM daily_sales WHERE sale_date >= DATE '2022-01-01' AND units > 0
