-- uses: line_predictions
SELECT *, row_number() OVER (ORDER BY price_rmse NULLS LAST, start_ym)::INTEGER AS window_rank
FROM (
    SELECT start_ym,
           (SELECT count(*) FROM usable_sales WHERE is_test = 0 AND contract_ym BETWEEN start_ym AND 202206)
               AS fit_rows,
           sqrt(avg(pow(y - output, 2))) AS log_rmse, sqrt(avg(pow(target - price, 2))) AS price_rmse
    FROM unnest([200701, 201310, 201701, 202001]) AS _(start_ym)
    LEFT JOIN line_predictions ON purpose = 'window' AND number = start_ym AND is_test = 0 AND contract_ym >= 202207
    GROUP BY start_ym
)
