-- uses: sales_with_promotions, markdown_regression
SELECT sale_date, sku_id, store_id, markdown_pct, amount, units,
       (SELECT intercept + slope * markdown_pct FROM markdown_regression WHERE target = 'amount') AS fitted_amount,
       (SELECT intercept + slope * markdown_pct FROM markdown_regression WHERE target = 'units') AS fitted_units
FROM sales_with_promotions
WHERE promo_flag = 1 AND markdown_pct > 0 AND markdown_pct < 60
