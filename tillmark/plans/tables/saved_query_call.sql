SELECT call_no, store_id, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM (VALUES (1, DATE '2022-01-01', DATE '2022-12-13', 1),
             (2, DATE '2020-02-01', DATE '2020-11-30', 5)) calls (call_no, first_day, last_day, min_units)
JOIN daily_sales ON sale_date BETWEEN first_day AND last_day AND units >= min_units
GROUP BY call_no, store_id
