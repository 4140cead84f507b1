SELECT play, entity_id, count(*) AS row_count, count(DISTINCT step) AS distinct_steps,
       count(DISTINCT sample_ts) AS distinct_times, row_count > distinct_steps AS repeated_key,
       distinct_steps <> distinct_times AS clock_mismatch
FROM tracking
GROUP BY play, entity_id
HAVING repeated_key OR clock_mismatch
