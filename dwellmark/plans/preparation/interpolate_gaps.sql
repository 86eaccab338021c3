-- uses: sales
WITH cells AS (
    SELECT is_test, row_id, p, column_name, value::DOUBLE AS value
    FROM (SELECT *, row_number() OVER (ORDER BY is_test, row_id) AS p FROM sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (floor, built_year, households, parking, gross_area, lon, lat))
), neighbours AS (
    SELECT *,
           last_value(value IGNORE NULLS) OVER earlier AS a, max(if(value IS NULL, NULL, p)) OVER earlier AS i,
           last_value(value IGNORE NULLS) OVER later AS b, min(if(value IS NULL, NULL, p)) OVER later AS j
    FROM cells
    WINDOW earlier AS (PARTITION BY column_name ORDER BY p), later AS (PARTITION BY column_name ORDER BY p DESC)
)
PIVOT (
    SELECT is_test, row_id, column_name, coalesce(value, a + (b - a) * (p - i) / (j - i), a) AS filled FROM neighbours
)
ON column_name IN ('floor', 'built_year', 'households', 'parking', 'gross_area', 'lon', 'lat') USING first(filled)
