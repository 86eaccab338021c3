-- uses: sales
SELECT is_test, row_id, contract_date, contract_year, contract_ym % 100 AS contract_month, district, neighbourhood,
       if(district IN ('강남구', '서초구', '송파구'), 1, 0) AS is_top3_district,
       if(length(homepage) > 4 AND regexp_matches(homepage, '[A-Za-z]') AND homepage NOT LIKE '%@%', 1, 0)
           AS has_homepage,
       if(permit = 'Y', 1, 0) AS permit, age, coalesce(length(name), 0)::INTEGER AS name_length,
       coalesce(complex_type, '기타') AS complex_type
FROM sales
