-- uses: sales
WITH keyed AS (
    SELECT is_test, row_id, contract_ym, area,
           CASE WHEN target > 0 AND area > 0 THEN ln(1 + target) - ln(area) END AS label,
           coalesce(district, '') AS district, coalesce(neighbourhood, '') AS neighbourhood, coalesce(name, '') AS name
    FROM sales
), history AS (
    SELECT *, label - avg(label) OVER (PARTITION BY contract_ym) AS premium FROM keyed WHERE label IS NOT NULL
), markets AS (
    SELECT contract_ym, avg(label) AS market
    FROM (SELECT asked.contract_ym, label
          FROM (SELECT DISTINCT contract_ym FROM keyed) asked JOIN history ON history.contract_ym < asked.contract_ym
          QUALIFY dense_rank() OVER (PARTITION BY asked.contract_ym ORDER BY history.contract_ym DESC) <= 6)
    GROUP BY ALL
), pasts AS (
    SELECT is_test, row_id, contract_ym, area,
           count(premium) AS district_count, coalesce(sum(premium), 0) AS district_sum,
           count(*) FILTER (near) AS neighbourhood_count, coalesce(sum(premium) FILTER (near), 0) AS neighbourhood_sum,
           count(*) FILTER (same) AS name_count, coalesce(sum(premium) FILTER (same), 0) AS name_sum
    FROM (SELECT own.*, premium, own.neighbourhood = past.neighbourhood AS near, near AND own.name = past.name AS same
          FROM keyed own LEFT JOIN history past ON past.district = own.district AND past.contract_ym < own.contract_ym)
    GROUP BY ALL
)
SELECT is_test, row_id, market,
       district_count, district_sum / (district_count + 1) AS district_premium,
       neighbourhood_count, (neighbourhood_sum + district_premium) / (neighbourhood_count + 1) AS neighbourhood_premium,
       name_count, (name_sum + neighbourhood_premium) / (name_count + 1) AS name_premium,
       market + name_premium + CASE WHEN area > 0 THEN ln(area) END AS estimate
FROM pasts LEFT JOIN markets USING (contract_ym)
