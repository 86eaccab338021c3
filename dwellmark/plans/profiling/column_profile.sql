-- uses: sale_numbers, sale_texts
WITH presence AS (
    SELECT is_test, column_name, value IS NOT NULL AS present FROM sale_numbers
    UNION ALL SELECT is_test, column_name, value IS NOT NULL FROM sale_texts
    UNION ALL SELECT is_test, 'row_id', row_id IS NOT NULL FROM sales
), counts AS (
    SELECT if(is_test = 0, 'deals_train', 'deals_test') AS table_name, column_name,
           count(*) AS row_count, count(*) FILTER (present) AS non_null_count
    FROM presence GROUP BY ALL
)
SELECT table_name, column_name, (ordinal_position - 1)::INTEGER AS position,
       CASE stored.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(stored.data_type) END
           AS data_type,
       CASE WHEN column_name = 'row_id' THEN 'id'
            WHEN stored.data_type = 'VARCHAR' OR column_name IN ('lot_main', 'lot_sub') THEN 'categorical'
            ELSE 'continuous' END AS role,
       coalesce(row_count, 0) AS row_count, coalesce(non_null_count, 0) AS non_null_count
FROM information_schema.columns AS stored LEFT JOIN counts USING (table_name, column_name)
WHERE table_name IN ('deals_train', 'deals_test')
