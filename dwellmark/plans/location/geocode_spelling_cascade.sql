-- uses: sales, address_requests
WITH full_forms AS (
    SELECT is_test, row_id, part, region || ' ' || detail AS address,
           regexp_extract_all(address, '[^\t-\r\x{85}\p{Z}]+') AS words
    FROM sales UNPIVOT (detail FOR part IN (lot, road))
    WHERE regexp_matches(detail, '[^\t-\r\x{85}\p{Z}]')
), spellings AS (
    SELECT *, list_position(['lot', 'road', 'relaxed_road', 'relaxed_lot'], spelling) AS place
    FROM (
        SELECT is_test, row_id, part AS spelling, address FROM full_forms
        UNION ALL
        SELECT is_test, row_id, 'relaxed_' || part, array_to_string(words[:2] || words[4:], ' ')
        FROM full_forms WHERE right(words[3], 1) IN ('동', '가', '로')
    )
    QUALIFY place = min(place) OVER (PARTITION BY is_test, row_id, address)
), tried AS (
    FROM spellings LEFT JOIN address_requests USING (address)
    QUALIFY place <= coalesce(min(place) FILTER (result = 'hit') OVER (PARTITION BY is_test, row_id), 4)
)
SELECT is_test, row_id,
       CASE WHEN count(place) = 0 THEN 'no_address'
            WHEN count(place) = count(*) FILTER (result = 'miss') THEN 'failed'
            ELSE coalesce(max(spelling) FILTER (result = 'hit'), 'deferred') END AS outcome,
       max(tried.lon) AS lon, max(tried.lat) AS lat, count(place)::INTEGER AS spellings_tried
FROM sales LEFT JOIN tried USING (is_test, row_id)
WHERE sales.lon IS NULL
GROUP BY is_test, row_id
