-- uses: sales
SELECT is_test, row_id, area
FROM sales, (SELECT quantile_cont(area, 0.25) AS q1, quantile_cont(area, 0.75) AS q3 FROM deals_train)
WHERE is_test = 1 OR area BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
