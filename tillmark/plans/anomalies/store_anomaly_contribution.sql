WITH findings AS (
    SELECT * REPLACE (if(isnan(deviation), NULL, deviation) AS deviation) FROM anomalies
)
SELECT week_end, week_index, sku_id, part.store_id, whole.units AS sku_units, part.units AS store_units,
       whole.deviation AS sku_deviation, part.deviation AS store_deviation,
       100 * part.deviation / nullif(sum(part.deviation) OVER anomaly, 0) AS contribution_pct,
       whole.consecutive_count, if(isnan(lon), NULL, lon) AS lon, if(isnan(lat), NULL, lat) AS lat
FROM (FROM findings WHERE grain = 'SKU' AND consecutive_count >= 2) whole
JOIN (FROM findings WHERE grain = 'STORE') part USING (week_end, week_index, sku_id, increase)
LEFT JOIN stores ON stores.store_id = part.store_id
WINDOW anomaly AS (PARTITION BY week_end, week_index, sku_id)
