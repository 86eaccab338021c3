-- uses: sales
-- Each sale with the register's point for the first spelling of its address that the register knows.
WITH full_forms AS (
    SELECT is_test, row_id, part, region || ' ' || detail AS address,
           regexp_extract_all(address, '[^\t-\r\x{85}\p{Z}]+') AS words
    FROM sales UNPIVOT (detail FOR part IN (lot, road))
    WHERE regexp_matches(detail, '[^\t-\r\x{85}\p{Z}]')
), spellings AS (
    SELECT is_test, row_id, part AS matched_by, address FROM full_forms
    UNION ALL
    SELECT is_test, row_id, 'relaxed_' || part, array_to_string(words[:2] || words[4:], ' ')
    FROM full_forms WHERE right(words[3], 1) IN ('동', '가', '로')
), matches AS (
    FROM spellings JOIN gazetteer USING (address)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (
        PARTITION BY is_test, row_id
        ORDER BY list_position(['lot', 'road', 'relaxed_lot', 'relaxed_road'], matched_by), entry_id
    ) = 1
)
SELECT is_test, row_id, sales.lon, sales.lat, matched_by, matches.lon AS listed_lon, matches.lat AS listed_lat,
       coalesce(has_spelling, false) AS has_spelling
FROM sales
LEFT JOIN matches USING (is_test, row_id)
LEFT JOIN (SELECT is_test, row_id, count(address) > 0 AS has_spelling FROM spellings GROUP BY ALL) USING (is_test, row_id)
