-- uses: training_nulls
SELECT column_name, null_count, null_pct, row_number() OVER (ORDER BY null_pct DESC, position)::INTEGER AS report_rank
FROM training_nulls
WHERE null_count > 0
