-- uses: listed_sales
WITH measured AS (
    SELECT *, coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS is_valid,
           CASE WHEN is_valid AND matched_by IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(1,
               pow(sin(radians(listed_lat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(listed_lat)) * pow(sin(radians(listed_lon - lon) / 2), 2))))
           END AS distance_km
    FROM listed_sales
)
SELECT is_test, row_id, finding, listed_lon, listed_lat, distance_km
FROM measured, (VALUES ('unknown_address'), ('invalid_point'), ('misplaced_point')) AS findings(finding)
WHERE CASE finding WHEN 'unknown_address' THEN has_spelling AND matched_by IS NULL
                   WHEN 'invalid_point' THEN coalesce(lon, lat) IS NOT NULL AND NOT is_valid
                   ELSE distance_km > 1 END
