-- uses: training_nulls
SELECT column_name, wanted.position, null_count, null_pct
FROM (VALUES ('road', 1), ('lot', 2), ('lot_main', 3), ('lot_sub', 4)) AS wanted(column_name, position)
JOIN training_nulls USING (column_name)
