-- uses: sales
WITH cells AS (
    SELECT is_test, row_id, contract_ym, if(target > 0 AND area > 0, ln(1 + target::DOUBLE), NULL) AS label,
           unnest(['all', 'name', 'builder', 'district', 'neighbourhood']) AS field,
           coalesce(unnest(['', name, builder, district, neighbourhood]), '') AS category
    FROM sales
), pasts AS (
    SELECT asked.*, count(past.label) AS past_rows, coalesce(sum(past.label), 0) AS past_sum
    FROM (SELECT DISTINCT field, category, contract_ym FROM cells) AS asked
    LEFT JOIN cells AS past
        ON past.field = asked.field AND past.category = asked.category AND past.contract_ym < asked.contract_ym
    GROUP BY ALL
), means AS (
    SELECT *, (past_sum + prior) / (past_rows + 1) AS mean
    FROM pasts
    JOIN (SELECT contract_ym, past_sum / nullif(past_rows, 0) AS prior FROM pasts WHERE field = 'all')
        USING (contract_ym)
)
SELECT is_test, row_id, max(prior) AS prior,
       max(past_rows) FILTER (field = 'name') AS name_count,
       max(mean) FILTER (field = 'name') AS name_mean,
       max(past_rows) FILTER (field = 'builder') AS builder_count,
       max(mean) FILTER (field = 'builder') AS builder_mean,
       max(past_rows) FILTER (field = 'district') AS district_count,
       max(mean) FILTER (field = 'district') AS district_mean,
       max(past_rows) FILTER (field = 'neighbourhood') AS neighbourhood_count,
       max(mean) FILTER (field = 'neighbourhood') AS neighbourhood_mean
FROM cells JOIN means USING (field, category, contract_ym)
GROUP BY is_test, row_id
