-- uses: coordinate_backfill
WITH located AS (
    SELECT coordinate_backfill.*, district, name, target, abs(lat) <= 90 AND abs(lon) <= 180 AS is_valid
    FROM coordinate_backfill JOIN (SELECT * EXCLUDE (lon, lat) FROM sales) USING (is_test, row_id)
), leader AS (
    SELECT district, name, arg_min(lon, row_id) AS lon, arg_min(lat, row_id) AS lat
    FROM located
    WHERE is_test = 0 AND name <> '' AND target > 0 AND is_valid
    GROUP BY district, name
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY sum(target) / count(*) DESC, name) = 1
)
SELECT is_test, row_id, district, leader.name AS leader_name,
       CASE WHEN is_valid AND leader.name IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(1,
           pow(sin(radians(leader.lat - sale.lat) / 2), 2)
           + cos(radians(sale.lat)) * cos(radians(leader.lat)) * pow(sin(radians(leader.lon - sale.lon) / 2), 2))))
       END AS leader_km
FROM located AS sale LEFT JOIN leader USING (district)
