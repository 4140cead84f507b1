-- uses: sales_with_promotions
SELECT *, intercept + slope * markdown_pct AS fitted_units
FROM (
    SELECT sale_date, sku_id, store_id, markdown_pct, units,
           CASE WHEN count(DISTINCT markdown_pct) OVER sku > 1
                THEN regr_slope(units, markdown_pct) OVER sku END AS slope,
           CASE WHEN count(DISTINCT markdown_pct) OVER sku > 1
                THEN regr_intercept(units, markdown_pct) OVER sku END AS intercept
    FROM sales_with_promotions
    WHERE units IS NOT NULL AND markdown_pct < 60
    WINDOW sku AS (PARTITION BY sku_id)
)
