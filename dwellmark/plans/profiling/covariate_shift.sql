-- uses: sales
WITH observed AS (
    SELECT is_test, feature, value::DOUBLE AS value
    FROM sales UNPIVOT INCLUDE NULLS (value FOR feature IN (area, floor, built_year, contract_ym, age))
), summary AS (
    SELECT feature, list(value ORDER BY value) FILTER (is_test = 0 AND value IS NOT NULL) AS sorted,
           avg(value) FILTER (is_test = 0) AS train_mean, avg(value) FILTER (is_test = 1) AS test_mean
    FROM observed GROUP BY feature
), deciles AS (
    SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges FROM summary
), shares AS (
    SELECT feature, if(value IS NULL, -1, len([edge FOR edge IN edges IF edge < value])) AS bin,
           greatest(count(*) FILTER (is_test = 0) / (SELECT count(*) FROM deals_train), 0.0001) AS p,
           greatest(count(*) FILTER (is_test = 1) / (SELECT count(*) FROM deals_test), 0.0001) AS q
    FROM observed JOIN deciles USING (feature) GROUP BY feature, bin
)
SELECT feature, count(*)::INTEGER AS bin_count, nullif(sum((q - p) * ln(q / p)), 'NaN'::DOUBLE) AS psi,
       train_mean, test_mean
FROM shares JOIN summary USING (feature)
GROUP BY feature, train_mean, test_mean
