-- uses: coordinate_backfill
WITH RECURSIVE located AS (
    SELECT is_test, row_id, name, kept.lon, kept.lat, row_number() OVER (ORDER BY is_test, row_id) AS place
    FROM coordinate_backfill AS kept JOIN sales USING (is_test, row_id)
), spots AS (
    SELECT name, lon, lat, min(place) AS id, count(*) AS weight
    FROM located WHERE name <> '' AND abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL
), near AS (
    SELECT a.id, b.id AS other, b.weight
    FROM spots AS a JOIN spots AS b USING (name)
    WHERE 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) <= 0.3
), cores AS (
    SELECT id FROM near GROUP BY id HAVING sum(weight) >= 3
), reached(id, origin) AS (
    SELECT id, id FROM cores
    UNION
    SELECT other, origin FROM reached JOIN near USING (id) WHERE other IN (FROM cores)
), joined AS (
    SELECT near.id, min(origin) AS origin FROM near LEFT JOIN reached ON reached.id = near.other GROUP BY near.id
)
SELECT is_test, row_id, name,
       CASE WHEN id IS NULL THEN 'unplaced' WHEN id IN (FROM cores) THEN 'core'
            WHEN origin IS NULL THEN 'noise' ELSE 'border' END AS role,
       if(origin IS NULL, NULL, dense_rank() OVER (PARTITION BY name ORDER BY origin))::INTEGER AS complex_no,
       if(origin IS NULL, NULL, count(*) OVER (PARTITION BY origin)) AS complex_sales
FROM located LEFT JOIN spots USING (name, lon, lat) LEFT JOIN joined USING (id)
