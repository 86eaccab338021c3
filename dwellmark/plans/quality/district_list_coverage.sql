-- uses: sales
SELECT coalesce(found.district, listed.district) AS district,
       CASE WHEN found.district IS NULL THEN 'absent' WHEN listed.district IS NULL THEN 'unlisted' ELSE 'listed' END
           AS status,
       coalesce(sales_there, 0) AS sale_count
FROM (SELECT district, count(*) AS sales_there FROM sales WHERE district IS NOT NULL GROUP BY district) AS found
FULL JOIN (SELECT unnest(['강서구', '영등포구', '동작구', '서초구', '강남구', '송파구', '강동구']) AS district) AS listed
    ON found.district = listed.district
