-- uses: sales
FROM (
    SELECT is_test, row_id, coalesce(name, '') AS name, 100 * contract_ym::BIGINT + contract_day AS contract_ymd,
           cancelled_on IS NOT NULL AS cancelled, target
    FROM sales
)
QUALIFY count(DISTINCT cancelled) OVER (PARTITION BY name, contract_ymd) = 2
