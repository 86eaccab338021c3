-- uses: complex_resolution, geocoded_transport_features
WITH members AS (
    FROM complex_resolution JOIN geocoded_transport_features USING (is_test, row_id, name) WHERE complex_no IS NOT NULL
), tallies AS (
    SELECT name, complex_no, complex_sales, measure, value::DOUBLE AS value, count(*) AS sale_count
    FROM members UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(subway|bus)_')))
    GROUP BY ALL
), modes AS (
    FROM tallies
    QUALIFY row_number() OVER (
        PARTITION BY name, complex_no, measure ORDER BY value IS NULL, sale_count DESC, value
    ) = 1
)
SELECT name, complex_no, complex_sales,
       (max(value) FILTER (measure = 'subway_km')) AS subway_km,
       (max(value) FILTER (measure = 'subway_1km'))::BIGINT AS subway_1km,
       (max(value) FILTER (measure = 'subway_500m'))::BIGINT AS subway_500m,
       (max(value) FILTER (measure = 'subway_300m'))::BIGINT AS subway_300m,
       (max(value) FILTER (measure = 'bus_km')) AS bus_km,
       (max(value) FILTER (measure = 'bus_1km'))::BIGINT AS bus_1km,
       (max(value) FILTER (measure = 'bus_500m'))::BIGINT AS bus_500m,
       (max(value) FILTER (measure = 'bus_300m'))::BIGINT AS bus_300m
FROM modes
GROUP BY name, complex_no, complex_sales
