-- uses: feed_records
SELECT period::INTEGER AS stat_year, category AS area_name, item AS class_name,
       CASE WHEN regexp_full_match(figure, '[+-]?[0-9]+') THEN try_cast(figure AS BIGINT) END AS population
FROM feed_records
WHERE feed = 'population' AND category <> '서울특별시' AND item IS NOT NULL AND regexp_full_match(period, '[0-9]{4}')
QUALIFY row_number() OVER (PARTITION BY period, category, item ORDER BY payload_id DESC, position DESC) = 1
