-- uses: active_assortment
SELECT sku_id,
       CASE WHEN count(DISTINCT price) = 1 THEN 'chain'
            WHEN count(DISTINCT (division_id, price)) = count(DISTINCT division_id) THEN 'division'
            WHEN count(DISTINCT (division_id, market_id, price)) = count(DISTINCT (division_id, market_id))
                THEN 'market'
            ELSE 'store' END AS priced_by,
       min(price) AS min_price, max(price) AS max_price
FROM active_assortment JOIN stores USING (store_id)
WHERE sku_id IS NOT NULL AND price IS NOT NULL AND division_id IS NOT NULL AND market_id IS NOT NULL
GROUP BY sku_id
