-- uses: cancellation_conflicts
SELECT cancelled, count(price) AS price_count, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS minimum,
       quantile_cont(price, 0.25) AS q1, median(price) AS median, quantile_cont(price, 0.75) AS q3,
       max(price) AS maximum
FROM (SELECT cancelled, target::DOUBLE AS price FROM cancellation_conflicts)
GROUP BY cancelled
