WITH names AS (
    SELECT unnest(['step', 'jersey', 'x', 'y', 'speed', 'distance', 'direction', 'orientation', 'acceleration', 'sa'])
               AS column_name
), numbers AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (play, entity_id, sample_ts, field_role))::DOUBLE FROM tracking)
    ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_dev, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max_value
FROM names LEFT JOIN (FROM numbers WHERE NOT isnan(v)) USING (column_name)
GROUP BY column_name
