-- uses: sales
SELECT is_test, row_id, area * age AS area_x_age,
       area / nullif(mean_area, 0) AS area_vs_district, age / nullif(mean_age, 0) AS age_vs_district
FROM sales LEFT JOIN (
    SELECT district, avg(area) AS mean_area, avg(age) AS mean_age FROM sales WHERE is_test = 0 GROUP BY district
) USING (district)
