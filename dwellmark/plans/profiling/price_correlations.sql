-- uses: sale_numbers
SELECT column_name, count(value) AS pair_count, nullif(corr(value, price), 'NaN'::DOUBLE) AS correlation
FROM sale_numbers
WHERE is_test = 0 AND column_name <> 'target'
GROUP BY column_name
