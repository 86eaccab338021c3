-- uses: sales
SELECT coalesce(district, 'NULL') AS district, contract_ym, count(*) AS sale_count,
       count(cancelled_on) AS cancelled_count,
       avg(target) FILTER (cancelled_on IS NULL AND target > 0) AS mean_price,
       max(target) FILTER (cancelled_on IS NULL AND target > 0) AS max_price
FROM sales
WHERE is_test = 0
GROUP BY 1, 2
