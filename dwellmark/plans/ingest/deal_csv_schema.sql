-- uses: delivered_fields
WITH cells AS (
    SELECT file_name, is_header, len(fields) AS width, generate_subscripts(fields, 1) - 1 AS position,
           unnest(fields) AS value
    FROM delivered_fields
), headers AS (
    SELECT file_name, width, position, regexp_replace(value, '^k-', '') AS header FROM cells WHERE is_header
)
SELECT file_name, position::INTEGER AS position,
       CASE header WHEN '전용면적(㎡)' THEN '전용면적'
                   WHEN '건설사(시공사)' THEN '건설사'
                   WHEN '단지분류(아파트,주상복합등등)' THEN '단지분류'
                   ELSE header END AS column_name,
       CASE WHEN position IN (16, 17, 36) THEN 'string'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS filled_count
FROM headers LEFT JOIN (FROM cells WHERE NOT is_header AND value <> '') USING (file_name, width, position)
GROUP BY file_name, position, header
