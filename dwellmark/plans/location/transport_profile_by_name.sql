-- uses: transport_values
SELECT name,
       (max(value) FILTER (measure = 'subway_km')) AS subway_km,
       (max(value) FILTER (measure = 'subway_1km'))::BIGINT AS subway_1km,
       (max(value) FILTER (measure = 'subway_500m'))::BIGINT AS subway_500m,
       (max(value) FILTER (measure = 'subway_300m'))::BIGINT AS subway_300m,
       (max(value) FILTER (measure = 'bus_km')) AS bus_km,
       (max(value) FILTER (measure = 'bus_1km'))::BIGINT AS bus_1km,
       (max(value) FILTER (measure = 'bus_500m'))::BIGINT AS bus_500m,
       (max(value) FILTER (measure = 'bus_300m'))::BIGINT AS bus_300m
FROM (
    FROM transport_values
    QUALIFY row_number() OVER (PARTITION BY name, measure ORDER BY value IS NULL, sale_count DESC, value) = 1
)
GROUP BY name
