-- uses: active_assortment
SELECT sku_id, count(DISTINCT store_id) AS store_count, count(DISTINCT price) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price, distinct_prices > 1 AS varies
FROM active_assortment
GROUP BY sku_id
