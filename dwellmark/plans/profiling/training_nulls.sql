-- uses: column_profile
SELECT column_name, position, row_count - non_null_count AS null_count,
       round_even(10000 * null_count / row_count, 0) / 100 AS null_pct
FROM column_profile
WHERE table_name = 'deals_train'
