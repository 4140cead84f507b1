WITH sales AS (
    SELECT sale_date, sku_id, store_id, vendor_id, amount, units, return_amount, return_units
    FROM daily_sales
    WHERE sale_date > DATE '2022-01-01' AND (amount IS NOT NULL OR return_amount <> 0)
), offers AS (
    SELECT * REPLACE (if(isnan(markdown_pct), NULL, markdown_pct) AS markdown_pct)
    FROM promotions
    WHERE promo_id IS NOT NULL AND begin_ts::DATE > DATE '2022-01-01'
), descriptions AS (
    SELECT DISTINCT ON (sku_id) sku_id, description FROM products ORDER BY sku_id, created_date DESC, description
), candidates AS (
    SELECT s.sale_date, s.sku_id, s.store_id, s.sale_date + (7 - isodow(s.sale_date))::INT AS week_end,
           d.description, s.vendor_id, s.amount, s.units, s.return_amount, s.return_units,
           o.* EXCLUDE (sku_id, store_id), (o.promo_id IS NOT NULL)::INT AS promo_flag
    FROM sales s
    LEFT JOIN offers o
           ON o.sku_id = s.sku_id AND o.store_id = s.store_id
          AND s.sale_date::TIMESTAMP BETWEEN o.begin_ts AND o.end_ts
          AND s.sale_date::TIMESTAMP <= o.effective_end_ts
    LEFT JOIN descriptions d ON d.sku_id = o.sku_id
)
SELECT DISTINCT ON (sale_date, sku_id, store_id) *
FROM candidates
WHERE NOT coalesce(deleted, false)
ORDER BY sale_date, sku_id, store_id, markdown_pct DESC, promo_id, vendor_id, amount, begin_ts, clearance,
         deleted, deleted_date, description, effective_begin_ts, effective_end_ts, effective_price, end_ts,
         long_desc, markdown_amount, promo_name, promo_price, promo_type, return_amount, return_units,
         short_desc, units, updated_ts
