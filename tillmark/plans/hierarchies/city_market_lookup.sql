SELECT city, market_id, market_name
FROM stores
WHERE city = (SELECT city FROM stores WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)
