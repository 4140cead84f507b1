-- uses: sales_with_promotions
SELECT sku_id, count(*) AS row_count, corr(markdown_pct, amount) AS correlation
FROM sales_with_promotions
WHERE promo_flag = 1 AND markdown_pct IS NOT NULL AND amount IS NOT NULL
GROUP BY sku_id
HAVING count(DISTINCT markdown_pct) > 1 AND count(DISTINCT amount) > 1 AND correlation > 0.5 + 1e-9
