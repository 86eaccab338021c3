-- uses: sales
WITH areas AS (
    SELECT unnest([coalesce(district, 'NULL'), 'ALL']) AS district, area FROM sales
), boxes AS (
    SELECT district, quantile_cont(area, 0.25) AS q1, median(area) AS median, quantile_cont(area, 0.75) AS q3
    FROM areas GROUP BY district
)
SELECT district, count(*) AS sale_count, q1, median, q3,
       min(area) FILTER (inside) AS whisker_low, max(area) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, area BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM areas JOIN boxes USING (district)
)
GROUP BY district, q1, median, q3
