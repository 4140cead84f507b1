-- uses: sold_since
SELECT sku_id, count(DISTINCT store_id) AS store_count, sum(units)::BIGINT AS units,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM sold_since
GROUP BY sku_id
