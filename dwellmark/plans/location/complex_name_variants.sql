-- uses: sales
WITH RECURSIVE spellings AS (
    SELECT *,
           regexp_extract_all(nfc_normalize(region || ' ' || lot), '[^\t-\r\x{85}\p{Z}]+') AS plot,
           lower(array_to_string(regexp_extract_all(nfc_normalize(name), '[^\t-\r\x{85}\p{Z}]+'), ' ')) AS form,
           list_filter(regexp_extract_all(form, '[0-9]+|[a-z]+'), lambda run: run < 'a' OR length(run) = 1) AS marks
    FROM (SELECT region, lot, name, count(*) AS sale_count FROM sales GROUP BY ALL)
    WHERE regexp_matches(lot, '[^\t-\r\x{85}\p{Z}]') AND regexp_matches(name, '[^\t-\r\x{85}\p{Z}]')
), links AS (
    -- DuckDB's levenshtein counts bytes, so one edit of a code point is spelled out.
    SELECT plot, a.form AS reached, b.form AS onward
    FROM spellings a JOIN spellings b USING (plot, marks)
    WHERE least(length(a.form), length(b.form)) >= 5 AND list_bool_or(list_transform(
        range(length(a.form) + 1),
        lambda i: left(a.form, i) = left(b.form, i) AND (
            substr(a.form, i + 2) IN (substr(b.form, i + 1), substr(b.form, i + 2))
            OR substr(a.form, i + 1) = substr(b.form, i + 2))))
), chains AS (
    SELECT plot, form, form AS reached FROM spellings
    UNION
    SELECT plot, form, onward FROM chains JOIN links USING (plot, reached)
)
SELECT own.region, own.lot, own.name, own.sale_count, usual.name AS usual_name,
       CASE WHEN own.name = usual.name THEN 'usual' WHEN own.form = usual.form THEN 'tidied' ELSE 'similar' END AS kind
FROM spellings own JOIN chains USING (plot, form)
JOIN spellings usual ON usual.plot = own.plot AND usual.form = reached
QUALIFY row_number() OVER (PARTITION BY own.region, own.lot, own.name ORDER BY usual.sale_count DESC, usual.name) = 1
