-- uses: sales
WITH asked AS (
    SELECT DISTINCT region || ' ' || detail AS address
    FROM (SELECT region, unnest([lot, road]) AS detail FROM sales)
    WHERE regexp_matches(detail, '[^\t-\r\x{85}\p{Z}]')
), forms AS (
    SELECT address,
           coalesce(array_to_string(regexp_extract_all(nfc_normalize(address), '[^\t-\r\x{85}\p{Z}]+'), ' '), '')
               AS form,
           regexp_extract_all(form, '[0-9-]+') AS numbers
    FROM (SELECT address FROM asked UNION SELECT address FROM gazetteer)
), matches AS (
    -- DuckDB's levenshtein counts bytes, so one edit of a code point is spelled out.
    SELECT a.address, entry_id, lon, lat, (a.form <> b.form)::INTEGER AS edits, a.address = b.address AS is_same
    FROM (asked JOIN forms USING (address)) AS a JOIN (gazetteer JOIN forms USING (address)) AS b USING (numbers)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND list_bool_or(list_transform(
        range(length(a.form) + 1),
        lambda i: left(a.form, i) = left(b.form, i) AND (
            substr(a.form, i + 2) IN (substr(b.form, i + 1), substr(b.form, i + 2))
            OR substr(a.form, i + 1) = substr(b.form, i + 2))))
), best AS (
    SELECT *, count(*) OVER (PARTITION BY address) AS match_count FROM matches
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY edits, is_same DESC, entry_id) = 1
)
SELECT address,
       CASE WHEN is_same THEN 'exact' WHEN edits = 0 THEN 'tidied' WHEN edits = 1 THEN 'similar' ELSE 'unmatched' END
           AS kind,
       entry_id, edits, lon, lat, coalesce(match_count, 0) AS match_count
FROM asked LEFT JOIN best USING (address)
