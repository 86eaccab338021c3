-- uses: validate_deals
SELECT outcome, count(row_id) AS sale_count
FROM unnest(['price_not_positive', 'area_not_positive', 'impossible_date', 'future_month', 'no_address',
             'short_region', 'unknown_district']) AS rules(outcome)
LEFT JOIN validate_deals ON rule_name = outcome AND is_test = 0
GROUP BY outcome
UNION ALL SELECT 'quarantined', count(DISTINCT row_id) FROM validate_deals WHERE is_test = 0
UNION ALL SELECT 'clean', count(*) FROM deals_train ANTI JOIN (FROM validate_deals WHERE is_test = 0) USING (row_id)
