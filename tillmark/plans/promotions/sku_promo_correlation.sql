-- uses: sales_with_promotions
WITH points AS (
    SELECT sku_id, promo_flag, avg(amount) AS amount
    FROM sales_with_promotions
    GROUP BY sale_date, sku_id, store_id, promo_flag
)
SELECT sku_id, count(amount) AS points,
       CASE WHEN count(DISTINCT amount) > 1 AND count(DISTINCT promo_flag) FILTER (amount IS NOT NULL) > 1
            THEN corr(promo_flag, amount) END AS correlation
FROM points
GROUP BY sku_id
