-- uses: unambiguous_alerts, sales_with_promotions
WITH alerted AS (
    SELECT alert_week, sku_id, count(DISTINCT user_id) AS user_count, min(deviation_pct) AS deviation_pct
    FROM unambiguous_alerts
    WHERE alert_week IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT week_end AS alert_week, sku_id, sum(amount)::DECIMAL(28, 2) AS amount FROM sales_with_promotions GROUP BY ALL
), best AS (
    SELECT week_end AS alert_week, sku_id, promo_id, min(promo_name) AS promo_name, max(markdown_pct) AS markdown_pct,
           count(DISTINCT store_id) AS promo_stores, sum(amount)::DECIMAL(28, 2) AS promo_amount
    FROM sales_with_promotions
    WHERE promo_id IS NOT NULL
    GROUP BY week_end, sku_id, promo_id
    QUALIFY row_number() OVER (PARTITION BY week_end, sku_id ORDER BY promo_amount DESC NULLS LAST, promo_id) = 1
)
SELECT * FROM alerted LEFT JOIN totals USING (alert_week, sku_id) LEFT JOIN best USING (alert_week, sku_id)
