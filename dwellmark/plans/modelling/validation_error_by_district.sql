-- uses: line_predictions
SELECT district, count(*) AS sale_count, sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error
FROM (
    SELECT unnest([coalesce(district, 'NULL'), 'ALL']) AS district, target - price AS error
    FROM line_predictions WHERE purpose = 'holdout' AND is_test = 0 AND contract_ym >= 202207
)
GROUP BY district
