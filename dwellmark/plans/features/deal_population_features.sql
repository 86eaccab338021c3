-- uses: sales
SELECT is_test, row_id, total AS population, male, female,
       round_even(10000 * male / nullif(female, 0), 0) / 10000 AS sex_ratio
FROM sales LEFT JOIN (
    SELECT stat_year AS contract_year, area_name AS district,
           max(population) FILTER (class_name = '총인구수') AS total,
           max(population) FILTER (class_name = '남자인구수') AS male,
           max(population) FILTER (class_name = '여자인구수') AS female
    FROM district_population GROUP BY ALL
) USING (contract_year, district)
