-- uses: deal_row_features, brand_tiers, deal_population_features, deal_rate_features, transport_profile_by_name
SELECT row_id, contract_date, contract_ym, contract_year, contract_month, district, neighbourhood, is_top3_district,
       area, floor, has_homepage, permit, age, brand_tier, name_length,
       subway_km, subway_1km, subway_500m, subway_300m, bus_km, bus_1km, bus_500m, bus_300m,
       population, sex_ratio, loanrate_1m, loanrate_3m, loanrate_6m, loanrate_12m, target, is_test
FROM (SELECT is_test, row_id, name, area, floor, target FROM sales)
JOIN deal_row_features USING (is_test, row_id)
JOIN brand_tiers USING (is_test, row_id)
JOIN deal_population_features USING (is_test, row_id)
JOIN deal_rate_features USING (is_test, row_id)
LEFT JOIN transport_profile_by_name USING (name)
