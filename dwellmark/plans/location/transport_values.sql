-- uses: geocoded_transport_features
-- How often each value of each transport measure occurs under a name.
SELECT name, measure, value::DOUBLE AS value, count(*) AS sale_count
FROM geocoded_transport_features UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(subway|bus)_')))
WHERE name <> ''
GROUP BY ALL
