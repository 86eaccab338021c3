-- uses: line_predictions
SELECT unnest(['intercept', 'log_area', 'months', 'age', 'top3']) AS term, unnest([intercept] || slopes) AS coefficient,
       fit_rows,
       (SELECT sqrt(avg(pow(y - output, 2))) FROM line_predictions
        WHERE purpose = 'holdout' AND is_test = 0 AND contract_ym >= 202207) AS valid_rmse
FROM fitted_lines
WHERE purpose = 'holdout'
