WITH sums AS (
    SELECT sku_id, count(units) AS n, sum(units) AS total, sum(units::HUGEINT * units) AS squares
    FROM daily_sales
    WHERE sale_date > DATE '2022-01-01'
    GROUP BY sku_id
)
SELECT *, (row_number() OVER (ORDER BY units_variance DESC, sku_id))::INT AS place
FROM (SELECT sku_id, (n * squares - total * total) / nullif(n * (n - 1), 0) AS units_variance FROM sums)
QUALIFY place <= 10
