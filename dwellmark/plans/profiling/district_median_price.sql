-- uses: sales
SELECT contract_year, district, count(*) AS sale_count, median(target::DOUBLE) AS median_price
FROM sales
WHERE is_test = 0 AND district IS NOT NULL
GROUP BY contract_year, district
