SELECT sku_id, avg(on_order / nullif(on_hand, 0)) AS mean_ratio, count(on_order / nullif(on_hand, 0)) AS ratio_rows
FROM assortment
WHERE year(run_ts) = 2022
GROUP BY sku_id
