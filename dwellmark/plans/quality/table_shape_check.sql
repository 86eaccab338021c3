WITH shapes AS (
    SELECT table_name, any_value(row_count) AS row_count, list(column_name ORDER BY column_name) AS names
    FROM (
        SELECT 'deals_train' AS table_name, count(*) AS row_count FROM deals_train
        UNION ALL SELECT 'deals_test', count(*) FROM deals_test
        UNION ALL SELECT 'submission_template', count(*) FROM submission_template
    ) JOIN information_schema.columns USING (table_name)
    GROUP BY table_name
)
SELECT a.table_name AS left_table, b.table_name AS right_table, a.row_count AS left_rows, b.row_count AS right_rows,
       len(a.names)::INTEGER AS left_columns, len(b.names)::INTEGER AS right_columns,
       CASE WHEN left_rows = right_rows THEN if(left_columns = right_columns, 'both', 'rows_only')
            ELSE if(left_columns = right_columns, 'columns_only', 'neither') END AS verdict,
       [name FOR name IN a.names IF NOT list_contains(b.names, name)] AS left_only,
       [name FOR name IN b.names IF NOT list_contains(a.names, name)] AS right_only
FROM shapes AS a, shapes AS b
WHERE (a.table_name, b.table_name) IN (('deals_train', 'deals_test'), ('deals_test', 'submission_template'))
