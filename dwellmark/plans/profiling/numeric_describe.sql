-- uses: sale_numbers
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
       quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.8) AS p80, quantile_cont(value, 0.9) AS p90,
       max(value) AS maximum
FROM sale_numbers
GROUP BY column_name
