-- uses: usable_sales, time_series_folds
-- The least-squares line of each span of months, by Gauss-Jordan elimination on the covariance matrix.
WITH RECURSIVE spans AS (
    SELECT 'holdout' AS purpose, 0 AS number, -2147483648 AS first_ym, 202206 AS last_ym
    UNION ALL SELECT 'all', 0, -2147483648, 2147483647
    UNION ALL SELECT 'window', start_ym, start_ym, 202206 FROM unnest([200701, 201310, 201701, 202001]) AS _(start_ym)
    UNION ALL SELECT 'fold', fold, -2147483648, train_to FROM time_series_folds
), moments AS (
    SELECT purpose, number, count(*) AS fit_rows, avg(y) AS mean_y, [avg(x1), avg(x2), avg(x3), avg(x4)] AS mean_x,
           [[var_pop(x1), covar_pop(x1, x2), covar_pop(x1, x3), covar_pop(x1, x4), covar_pop(x1, y)],
            [covar_pop(x2, x1), var_pop(x2), covar_pop(x2, x3), covar_pop(x2, x4), covar_pop(x2, y)],
            [covar_pop(x3, x1), covar_pop(x3, x2), var_pop(x3), covar_pop(x3, x4), covar_pop(x3, y)],
            [covar_pop(x4, x1), covar_pop(x4, x2), covar_pop(x4, x3), var_pop(x4), covar_pop(x4, y)]] AS m
    FROM spans JOIN usable_sales ON is_test = 0 AND contract_ym BETWEEN first_ym AND last_ym
    GROUP BY purpose, number
), eliminated(purpose, number, k, m) AS (
    SELECT purpose, number, 1, m FROM moments
    UNION ALL
    SELECT purpose, number, k + 1,
           [[CASE WHEN m[k][k] < 1e-12 THEN if(i = k, 0, m[i][j])
                  WHEN i = k THEN m[k][j] / m[k][k]
                  ELSE m[i][j] - m[i][k] * m[k][j] / m[k][k] END FOR j IN range(1, 6)] FOR i IN range(1, 5)]
    FROM eliminated WHERE k <= 4
)
SELECT purpose, number, fit_rows, slopes, mean_y - list_dot_product(slopes, mean_x) AS intercept
FROM (SELECT purpose, number, [m[1][5], m[2][5], m[3][5], m[4][5]] AS slopes FROM eliminated WHERE k = 5)
JOIN moments USING (purpose, number)
