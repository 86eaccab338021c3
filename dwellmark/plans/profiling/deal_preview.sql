-- uses: sales
SELECT is_test, row_id, row_number() OVER (PARTITION BY is_test ORDER BY row_id)::INTEGER AS position,
       region, name, area, contract_ym, contract_day, target
FROM sales
QUALIFY position <= 5
