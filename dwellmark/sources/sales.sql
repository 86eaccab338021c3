-- Both sales tables, with the values that many statements derive from a row.
SELECT *,
       regexp_extract_all(region, '[^\t-\r\x{85}\p{Z}]+')[2] AS district,
       regexp_extract_all(region, '[^\t-\r\x{85}\p{Z}]+')[3] AS neighbourhood,
       contract_ym // 100 AS contract_year,
       try_strptime(printf('%04d-%02d-%02d', contract_year, contract_ym % 100, contract_day), '%Y-%m-%d')::DATE
           AS contract_date,
       CASE WHEN built_year IS NOT NULL THEN greatest(contract_year - built_year, 0) END AS age
FROM (SELECT 0 AS is_test, * FROM deals_train UNION ALL BY NAME SELECT 1 AS is_test, * FROM deals_test)
