-- uses: current_price_spread
SELECT sku_id, max_price AS price, (row_number() OVER (ORDER BY max_price DESC, sku_id))::INT AS place
FROM current_price_spread
QUALIFY place <= 10
