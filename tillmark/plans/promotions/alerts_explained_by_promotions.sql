-- uses: promo_alert_effect
SELECT sku_id,
       count(*) FILTER (week_class = 'PROMO ALERT') AS promo_alert_weeks,
       count(*) FILTER (week_class = 'PROMO') AS promo_only_weeks,
       count(*) FILTER (week_class = 'ALERT') AS alert_only_weeks,
       count(*) FILTER (week_class = 'NO PROMO ALERT') AS plain_weeks,
       promo_alert_weeks / nullif(promo_alert_weeks + alert_only_weeks, 0) AS explained_share,
       count(*) FILTER (promo_flag = 1) / count(*) AS promo_week_share,
       correlation
FROM promo_alert_effect
WHERE sku_id IS NOT NULL
GROUP BY sku_id, correlation
