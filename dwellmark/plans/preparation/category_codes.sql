-- uses: sale_texts
SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY in_train DESC, label) - 1 AS code,
       in_train
FROM (
    SELECT column_name, coalesce(value, 'NULL') AS label, bool_or(is_test = 0) AS in_train FROM sale_texts GROUP BY ALL
)
