-- uses: feature_table, geocode_rejects
SELECT stage, is_test, count(row_id) AS row_count, count(place) AS located_count
FROM (SELECT unnest(['raw', 'geocoded', 'rejected', 'transport', 'features']) AS stage)
CROSS JOIN (VALUES (0), (1)) AS tags(is_test)
LEFT JOIN (
    SELECT 'raw' AS stage, is_test, row_id, lon AS place FROM sales
    UNION ALL SELECT 'geocoded', is_test, row_id, lon FROM coordinate_backfill
    UNION ALL SELECT 'rejected', is_test, row_id, NULL FROM geocode_rejects WHERE removed
    UNION ALL SELECT 'transport', is_test, row_id, subway_km FROM geocoded_transport_features
    UNION ALL SELECT 'features', is_test, row_id, subway_km FROM feature_table
) USING (stage, is_test)
GROUP BY stage, is_test
