-- uses: sales
-- The label y and the features log_area, months, age and top3 as x1 to x4.
SELECT is_test, row_id, contract_ym, district, target, if(target > 0, ln(1 + target), NULL) AS y, ln(area) AS x1,
       12 * (contract_year - 2007) + contract_ym % 100 AS x2, age AS x3,
       if(district IN ('강남구', '서초구', '송파구'), 1, 0) AS x4
FROM sales
WHERE (is_test = 1 OR target > 0) AND area > 0 AND built_year IS NOT NULL
