WITH sales AS (
    SELECT *, row_number() OVER () AS sale_no
    FROM daily_sales
    WHERE sale_date > DATE '2022-01-01' AND (amount IS NOT NULL OR return_amount <> 0)
), offers AS (
    SELECT * REPLACE (if(isnan(markdown_pct), NULL, markdown_pct) AS markdown_pct)
    FROM promotions
    WHERE promo_id IS NOT NULL AND begin_ts::DATE > DATE '2022-01-01' AND NOT coalesce(deleted, false)
), descriptions AS (
    SELECT DISTINCT ON (sku_id) sku_id, description FROM products ORDER BY sku_id, created_date DESC, description
)
SELECT s.sale_date, s.sku_id, s.store_id, s.vendor_id, s.sale_date + (7 - isodow(s.sale_date))::INT AS week_end,
       d.description, s.amount, s.units, o.promo_id, o.markdown_pct, (o.promo_id IS NOT NULL)::INT AS promo_flag
FROM sales s
LEFT JOIN offers o
       ON o.sku_id = s.sku_id AND o.store_id = s.store_id
      AND s.sale_date::TIMESTAMP BETWEEN o.begin_ts AND o.end_ts AND s.sale_date::TIMESTAMP <= o.effective_end_ts
LEFT JOIN descriptions d ON d.sku_id = s.sku_id
QUALIFY row_number() OVER (PARTITION BY s.sale_no ORDER BY o.markdown_pct DESC, o.promo_id) = 1
