-- uses: sales_with_promotions
SELECT sale_date, sku_id, store_id, week_end, vendor_id, amount, units, promo_id, markdown_pct, promo_flag
FROM sales_with_promotions
