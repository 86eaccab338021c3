-- uses: point_transport
SELECT is_test, row_id, name, point_transport.* EXCLUDE (lon, lat)
FROM sales LEFT JOIN point_transport USING (lon, lat)
