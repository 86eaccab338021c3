-- uses: accepted_lines
SELECT row_number() OVER (PARTITION BY is_test ORDER BY file_name, line_id) AS row_id,
       * EXCLUDE (line_id, file_name, is_test), is_test
FROM accepted_lines
