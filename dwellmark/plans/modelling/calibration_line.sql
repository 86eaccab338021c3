-- uses: line_predictions
SELECT if(contract_ym < 202207, 'fit', 'validation') AS split, count(*) AS sale_count,
       if(count(DISTINCT price) > 1, regr_slope(target, price), NULL) AS slope,
       if(count(DISTINCT price) > 1, regr_intercept(target, price), NULL) AS intercept,
       pow(nullif(corr(target, price), 'NaN'::DOUBLE), 2) AS r2
FROM line_predictions
WHERE purpose = 'holdout' AND is_test = 0
GROUP BY split
