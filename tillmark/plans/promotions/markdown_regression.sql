-- uses: sales_with_promotions
WITH cut AS (
    SELECT markdown_pct, unnest(['amount', 'units']) AS target, unnest([amount::DOUBLE, units]) AS y
    FROM sales_with_promotions
    WHERE promo_flag = 1 AND markdown_pct > 0 AND markdown_pct < 60
)
SELECT t.target, count(y) AS row_count,
       CASE WHEN count(DISTINCT markdown_pct) > 1 THEN regr_slope(y, markdown_pct) END AS slope,
       CASE WHEN count(DISTINCT markdown_pct) > 1 THEN regr_intercept(y, markdown_pct) END AS intercept
FROM (VALUES ('amount'), ('units')) t (target)
LEFT JOIN cut ON cut.target = t.target AND y IS NOT NULL
GROUP BY t.target
