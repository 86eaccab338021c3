-- uses: point_transport
SELECT is_test, row_id, name, point_transport.* EXCLUDE (lon, lat)
FROM coordinate_backfill
JOIN (SELECT is_test, row_id, name FROM sales) USING (is_test, row_id)
LEFT JOIN point_transport USING (lon, lat)
