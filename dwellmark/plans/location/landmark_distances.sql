-- uses: point_distances
SELECT is_test, row_id, business_east_km, business_west_km, river_km
FROM coordinate_backfill LEFT JOIN (
    SELECT lon, lat,
           min(km) FILTER (kind = 'landmark business_east') AS business_east_km,
           min(km) FILTER (kind = 'landmark business_west') AS business_west_km,
           min(km) FILTER (kind = 'landmark river') AS river_km
    FROM point_distances WHERE kind LIKE 'landmark %' GROUP BY lon, lat
) USING (lon, lat)
