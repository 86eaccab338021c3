-- uses: area_outlier_filter, interpolate_gaps
WITH kept AS (
    SELECT is_test, row_id, coalesce(target, 0) AS target, area, name, trunc(lot_main)::BIGINT::VARCHAR AS lot_main,
           builder, district, neighbourhood, (contract_ym::VARCHAR)[:4] AS year, (contract_ym::VARCHAR)[5:] AS month
    FROM sales SEMI JOIN area_outlier_filter USING (is_test, row_id)
), labels AS (
    SELECT is_test, row_id, column_name, coalesce(value, 'NULL') AS label,
           min(is_test) OVER (PARTITION BY column_name, coalesce(value, 'NULL')) AS test_only
    FROM kept
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, lot_main, builder, district, neighbourhood, year, month))
), codes AS (
    PIVOT (
        SELECT is_test, row_id, column_name,
               dense_rank() OVER (PARTITION BY column_name ORDER BY test_only, label) - 1 AS code
        FROM labels
    ) ON column_name IN ('name', 'lot_main', 'builder', 'district', 'neighbourhood', 'year', 'month')
    USING first(code) AS code
)
SELECT is_test, row_id, target, area, floor, built_year, households, parking, lon, lat,
       codes.* EXCLUDE (is_test, row_id),
       if(district IN ('강서구', '영등포구', '동작구', '서초구', '강남구', '송파구', '강동구'), 1, 0) AS is_south,
       if(built_year >= 2009, 1, 0) AS is_new
FROM kept JOIN interpolate_gaps USING (is_test, row_id) JOIN codes USING (is_test, row_id)
