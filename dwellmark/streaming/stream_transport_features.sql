-- uses: transport_features
SELECT * EXCLUDE (is_test, name) FROM transport_features WHERE is_test = 0
