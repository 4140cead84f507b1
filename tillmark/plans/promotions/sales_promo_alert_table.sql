-- uses: sales_with_promotions, weekly_promo_coverage, unambiguous_alerts, sku_promo_correlation
SELECT m.sale_date, m.sku_id, m.store_id, m.week_end, m.vendor_id, m.amount, m.return_amount, m.promo_id,
       m.promo_flag, w.distinct_promos, w.total_stores, w.promoted_stores, w.promo_store_ratio,
       (SELECT max(1) FROM unambiguous_alerts a WHERE a.sku_id = m.sku_id AND a.alert_week = m.week_end)
           AS alert_flag,
       c.correlation
FROM sales_with_promotions m
LEFT JOIN weekly_promo_coverage w ON w.sku_id = m.sku_id AND w.week_end = m.week_end
LEFT JOIN sku_promo_correlation c ON c.sku_id = m.sku_id
