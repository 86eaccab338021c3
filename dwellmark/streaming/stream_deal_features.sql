-- uses: brand_tiers, deal_population_features, deal_rate_features
SELECT row_id, contract_date, district, age, brand_tier, population, sex_ratio,
       loanrate_1m, loanrate_3m, loanrate_6m, loanrate_12m
FROM sales
JOIN brand_tiers USING (is_test, row_id)
JOIN deal_population_features USING (is_test, row_id)
JOIN deal_rate_features USING (is_test, row_id)
WHERE is_test = 0
