-- uses: point_distances
SELECT lon, lat,
       min(km) FILTER (kind = 'subway') AS subway_km,
       count(*) FILTER (kind = 'subway' AND km <= 1) AS subway_1km,
       count(*) FILTER (kind = 'subway' AND km <= 0.5) AS subway_500m,
       count(*) FILTER (kind = 'subway' AND km <= 0.3) AS subway_300m,
       min(km) FILTER (kind = 'bus') AS bus_km,
       count(*) FILTER (kind = 'bus' AND km <= 1) AS bus_1km,
       count(*) FILTER (kind = 'bus' AND km <= 0.5) AS bus_500m,
       count(*) FILTER (kind = 'bus' AND km <= 0.3) AS bus_300m
FROM point_distances
GROUP BY lon, lat
