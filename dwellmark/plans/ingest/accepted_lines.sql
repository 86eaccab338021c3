-- uses: delivered_fields
-- The delivered lines that are sales, typed.
SELECT line_id, file_name, is_test,
       f[1] AS region, f[2] AS lot, try_cast(f[3] AS DOUBLE) AS lot_main,
       try_cast(f[4] AS DOUBLE) AS lot_sub, f[5] AS name, try_cast(f[6] AS DOUBLE) AS area,
       try_cast(f[7] AS INTEGER) AS contract_ym, try_cast(f[8] AS INTEGER) AS contract_day,
       try_cast(f[9] AS INTEGER) AS floor, try_cast(f[10] AS INTEGER) AS built_year, f[11] AS road,
       try_cast(f[12] AS DOUBLE) AS cancelled_on, f[13] AS filed_on, f[14] AS deal_type,
       f[15] AS broker_location, f[16] AS complex_type, f[17] AS phone, f[18] AS fax, f[19] AS legacy_intro,
       f[20] AS tenure_type, f[21] AS management_type, f[22] AS corridor_type, f[23] AS heating_type,
       try_cast(f[24] AS DOUBLE) AS buildings, try_cast(f[25] AS DOUBLE) AS households, f[26] AS builder,
       f[27] AS developer, f[28] AS occupancy_approved_on, try_cast(f[29] AS DOUBLE) AS gross_area,
       try_cast(f[30] AS DOUBLE) AS residential_area, try_cast(f[31] AS DOUBLE) AS fee_area,
       try_cast(f[32] AS DOUBLE) AS units_to_60, try_cast(f[33] AS DOUBLE) AS units_60_85,
       try_cast(f[34] AS DOUBLE) AS units_85_135, try_cast(f[35] AS DOUBLE) AS units_over_135,
       f[36] AS homepage, f[37] AS registered_on, f[38] AS modified_on, f[39] AS insurance_no,
       f[40] AS security_type, f[41] AS power_contract, f[42] AS cleaning_type,
       try_cast(f[43] AS DOUBLE) AS footprint_area, try_cast(f[44] AS DOUBLE) AS parking,
       f[45] AS mandate_class, f[46] AS complex_approved_on, f[47] AS permit, f[48] AS fee_uploaded,
       try_cast(f[49] AS DOUBLE) AS lon, try_cast(f[50] AS DOUBLE) AS lat, f[51] AS complex_applied_on,
       try_cast(f[52] AS BIGINT) AS target
FROM (
    SELECT line_id, file_name, starts_with(file_name, 'test_')::INTEGER AS is_test,
           [nullif(x, '') FOR x IN fields] AS f
    FROM delivered_fields
    WHERE NOT is_header
)
WHERE len(f) = 52 - is_test
  AND list_count([contract_ym, contract_day, floor, built_year, target]) = list_count(f[7:10] || f[52:])
  AND list_bool_and([coalesce(regexp_full_match(f[i], '[+-]?[0-9]+'), true) FOR i IN [7, 8, 9, 10, 52]])
  AND list_bool_and([coalesce(regexp_full_match(f[i], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), true)
                     FOR i IN [3, 4, 6, 12, 24, 25, 29, 30, 31, 32, 33, 34, 35, 43, 44, 49, 50]])
