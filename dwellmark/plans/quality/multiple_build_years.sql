-- uses: sales
SELECT region, coalesce(name, '') AS name, road, list_sort(list_distinct(list(built_year))) AS built_years,
       count(*) AS sale_count
FROM sales
WHERE road IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(DISTINCT built_year) > 1
