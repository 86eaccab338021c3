-- uses: line_predictions
SELECT fold,
       (SELECT count(*) FROM usable_sales WHERE is_test = 0 AND contract_ym <= train_to) AS fit_rows,
       (SELECT count(*) FROM usable_sales WHERE is_test = 0 AND contract_ym BETWEEN valid_from AND valid_to)
           AS valid_rows,
       sqrt(avg(pow(y - output, 2))) AS log_rmse, sqrt(avg(pow(target - price, 2))) AS price_rmse,
       avg(sqrt(avg(pow(target - price, 2)))) OVER () AS mean_price_rmse
FROM time_series_folds LEFT JOIN line_predictions
    ON purpose = 'fold' AND number = fold AND is_test = 0 AND contract_ym BETWEEN valid_from AND valid_to
GROUP BY fold, train_to, valid_from, valid_to
