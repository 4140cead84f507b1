-- uses: sales_with_promotions
WITH cells AS (
    SELECT *, unnest(['markdown_pct', 'amount', 'units']) AS column_b
    FROM (SELECT *, unnest(['markdown_pct', 'amount', 'units']) AS column_a
          FROM (VALUES ('all', 0), ('promoted', 1)) t (row_set, least_flag))
), figures AS (
    SELECT promo_flag, MAP {'markdown_pct': markdown_pct, 'amount': amount::DOUBLE, 'units': units} AS figure
    FROM sales_with_promotions
), pairs AS (
    SELECT row_set, column_a, column_b, figure[column_a] AS a, figure[column_b] AS b
    FROM cells JOIN figures ON promo_flag >= least_flag
    WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT row_set, column_a, column_b, count(a) AS pair_rows,
       CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN corr(a, b) END AS correlation
FROM cells LEFT JOIN pairs USING (row_set, column_a, column_b)
GROUP BY ALL
