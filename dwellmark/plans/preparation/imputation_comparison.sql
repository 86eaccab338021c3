WITH cells AS (
    SELECT region, target, column_name, value
    FROM deals_train UNPIVOT INCLUDE NULLS (value FOR column_name IN (households, parking))
), modes AS (
    SELECT column_name, value AS mode FROM cells WHERE value IS NOT NULL GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
), variants AS (
    SELECT column_name, target, value, unnest(['none', 'zero', 'mode', 'region_median']) AS strategy,
           unnest([NULL, 0, mode, median(value) OVER (PARTITION BY column_name, region)]) AS fill
    FROM cells LEFT JOIN modes USING (column_name)
)
SELECT column_name, strategy, count(filled) AS value_count, avg(filled) AS mean, stddev_samp(filled) AS std,
       nullif(corr(filled, target), 'NaN'::DOUBLE) AS price_correlation
FROM (SELECT *, coalesce(value, fill) AS filled FROM variants)
GROUP BY column_name, strategy
