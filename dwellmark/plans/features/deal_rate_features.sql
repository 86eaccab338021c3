-- uses: sales, rate_history
SELECT is_test, row_id, sales.contract_ym, loanrate_1m, loanrate_3m, loanrate_6m, loanrate_12m
FROM sales LEFT JOIN (FROM rate_history WHERE NOT revised) USING (contract_ym)
