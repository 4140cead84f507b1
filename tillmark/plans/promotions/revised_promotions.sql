SELECT * FROM promotions AS exported
WHERE NOT EXISTS (
    SELECT 1 FROM promotion_changes AS change
    WHERE change.promo_id IS NOT DISTINCT FROM exported.promo_id
      AND change.sku_id IS NOT DISTINCT FROM exported.sku_id
      AND change.store_id IS NOT DISTINCT FROM exported.store_id
)
UNION ALL
SELECT * EXCLUDE (change_id, load_no) FROM promotion_changes
QUALIFY row_number() OVER (PARTITION BY promo_id, sku_id, store_id ORDER BY change_id DESC) = 1
