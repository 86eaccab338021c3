-- uses: sales
SELECT tags.is_test, bin::INTEGER AS bin, count(area) AS sale_count,
       count(area) / nullif(sum(count(area)) OVER (PARTITION BY tags.is_test), 0) AS share
FROM (VALUES (0), (1)) AS tags(is_test)
CROSS JOIN range(22) AS bins(bin)
LEFT JOIN sales ON sales.is_test = tags.is_test
     AND bin = CASE WHEN area < 0 THEN 0 WHEN area > 200 THEN 21 ELSE least(floor(area / 10) + 1, 20) END
GROUP BY tags.is_test, bin
