-- The unquoted fields of each delivered line that is well-formed CSV.
WITH lines AS (
    SELECT line_id, file_name, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           if(is_header, ltrim(line_text, chr(65279)), line_text) || ',' AS line,
           regexp_extract_all(line, '("([^"]|"")*"|[^,"][^,]*|),') AS pieces
    FROM deal_file_lines
)
SELECT line_id, file_name, is_header,
       [if(piece LIKE '"%', replace(piece[2:-3], '""', '"'), piece[:-2]) FOR piece IN pieces] AS fields
FROM lines
WHERE array_to_string(pieces, '') = line
