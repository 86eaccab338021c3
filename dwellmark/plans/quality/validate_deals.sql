-- uses: sales
SELECT is_test, row_id, rule_name
FROM (
    SELECT is_test, row_id,
           target <= 0 AS price_not_positive,
           area <= 0 AS area_not_positive,
           contract_date IS NULL AS impossible_date,
           contract_ym > 202309 AS future_month,
           NOT regexp_matches(concat(road, lot), '[^\t-\r\x{85}\p{Z}]') AS no_address,
           neighbourhood IS NULL AS short_region,
           district IS NULL OR district NOT IN (SELECT area_name FROM district_population) AS unknown_district
    FROM sales
) UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (is_test, row_id))))
WHERE broken
