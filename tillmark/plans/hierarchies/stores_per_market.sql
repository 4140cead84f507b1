SELECT market_id, market_name, count(DISTINCT store_id) AS store_count,
       (rank() OVER (ORDER BY count(DISTINCT store_id) DESC))::INT AS size_rank
FROM stores
GROUP BY market_id, market_name
