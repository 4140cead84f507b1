SELECT count(*) AS row_count, count(DISTINCT sku_id) AS distinct_skus, count(DISTINCT store_id) AS distinct_stores,
       count(DISTINCT vendor_id) AS distinct_vendors,
       count(DISTINCT (sku_id, store_id)) FILTER (on_shelf) AS distinct_sku_stores,
       count(DISTINCT (sale_date, sku_id, store_id, vendor_id))
           FILTER (on_shelf AND sale_date IS NOT NULL AND vendor_id IS NOT NULL) AS distinct_keys,
       sum(amount)::DECIMAL(28, 2) AS sum_amount, sum(return_amount)::DECIMAL(28, 2) AS sum_return_amount,
       sum(units)::DECIMAL(28, 2) AS sum_units
FROM (SELECT *, sku_id IS NOT NULL AND store_id IS NOT NULL AS on_shelf FROM daily_sales)
