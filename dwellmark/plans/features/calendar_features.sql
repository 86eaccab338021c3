-- uses: sales
SELECT is_test, row_id, contract_date, quarter(contract_date)::INTEGER AS contract_quarter,
       (isodow(contract_date) - 1)::INTEGER AS contract_weekday
FROM sales
