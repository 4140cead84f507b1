-- uses: pair_features
SELECT column_name, row_count - filled AS null_count, row_count
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS('^(p1_|p2_|dist)'))
             FROM pair_features WHERE contact IS NOT NULL)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
)
