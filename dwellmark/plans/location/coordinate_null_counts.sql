-- uses: coordinate_backfill
SELECT is_test, stage, count(row_id) AS row_count, count(row_id) FILTER (lon IS NULL) AS lon_nulls,
       count(row_id) FILTER (lat IS NULL) AS lat_nulls, count(row_id) FILTER (lon IS NULL AND lat IS NULL) AS both_nulls
FROM (VALUES (0, 'before'), (0, 'after'), (1, 'before'), (1, 'after')) AS wanted(is_test, stage)
LEFT JOIN (
    SELECT is_test, 'before' AS stage, row_id, lon, lat FROM sales
    UNION ALL SELECT is_test, 'after', row_id, lon, lat FROM coordinate_backfill
) USING (is_test, stage)
GROUP BY is_test, stage
