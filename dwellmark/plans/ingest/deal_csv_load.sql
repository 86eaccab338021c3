-- uses: accepted_lines
SELECT * EXCLUDE (line_id) FROM accepted_lines
