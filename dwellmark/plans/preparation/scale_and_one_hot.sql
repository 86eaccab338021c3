-- uses: sales
SELECT is_test, row_id,
       (area - area_mean) / coalesce(nullif(area_std, 0), 1) AS area_z,
       (floor - floor_mean) / coalesce(nullif(floor_std, 0), 1) AS floor_z,
       (built_year - year_mean) / coalesce(nullif(year_std, 0), 1) AS built_year_z,
       [if(known = district, 1, 0) FOR known IN districts] AS district_flags
FROM sales, (
    SELECT avg(area) AS area_mean, stddev_pop(area) AS area_std,
           avg(floor) AS floor_mean, stddev_pop(floor) AS floor_std,
           avg(built_year) AS year_mean, stddev_pop(built_year) AS year_std,
           list_sort(list_distinct(list(district))) AS districts
    FROM sales WHERE is_test = 0
)
