-- uses: store_anomaly_contribution, sales_with_promotions
SELECT week_end, week_index, sku_id, count(DISTINCT store_id) AS store_count,
       count(DISTINCT store_id) FILTER (promoted) AS promoted_stores,
       CASE WHEN count(contribution_pct) > 0
            THEN coalesce(sum(contribution_pct) FILTER (promoted), 0) END AS promoted_pct
FROM store_anomaly_contribution
LEFT JOIN (SELECT DISTINCT week_end, sku_id, store_id, true AS promoted
           FROM sales_with_promotions WHERE promo_flag = 1) USING (week_end, sku_id, store_id)
GROUP BY ALL
