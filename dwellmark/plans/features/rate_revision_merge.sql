-- uses: deal_rate_features
SELECT is_test, row_id, fresh.loanrate_1m, fresh.loanrate_3m, fresh.loanrate_6m, fresh.loanrate_12m,
       [fresh.loanrate_1m, fresh.loanrate_3m, fresh.loanrate_6m, fresh.loanrate_12m]
           IS DISTINCT FROM [kept.loanrate_1m, kept.loanrate_3m, kept.loanrate_6m, kept.loanrate_12m] AS changed
FROM deal_rate_features AS kept LEFT JOIN (FROM rate_history WHERE revised) AS fresh USING (contract_ym)
