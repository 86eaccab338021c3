-- uses: coordinate_backfill
-- The distance from every valid point of a sale to every valid station, stop and landmark point.
SELECT point.lon, point.lat, kind,
       2 * 6371.0 * asin(sqrt(least(1,
           pow(sin(radians(place.lat - point.lat) / 2), 2)
           + cos(radians(point.lat)) * cos(radians(place.lat)) * pow(sin(radians(place.lon - point.lon) / 2), 2)
       ))) AS km
FROM (SELECT DISTINCT lon, lat FROM coordinate_backfill) AS point, (
    SELECT 'subway' AS kind, lon, lat FROM subway_stations
    UNION ALL SELECT 'bus', lon, lat FROM bus_stops
    UNION ALL SELECT 'landmark ' || landmark, lon, lat FROM landmarks
    UNION ALL SELECT 'anywhere', 0, 0
) AS place
WHERE abs(point.lat) <= 90 AND abs(point.lon) <= 180 AND abs(place.lat) <= 90 AND abs(place.lon) <= 180
