-- uses: geocoded_transport_features
SELECT is_test, row_id,
       - subway_km + 0.25 * subway_1km + 0.5 * subway_500m + subway_300m
       - bus_km + 0.01 * bus_1km + 0.02 * bus_500m + 0.04 * bus_300m AS score
FROM geocoded_transport_features
