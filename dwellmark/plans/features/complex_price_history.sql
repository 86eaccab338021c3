WITH medians AS (
    SELECT coalesce(region, '') AS region, coalesce(name, '') AS name, coalesce(road, '') AS road,
           contract_ym // 100 * 4 + (contract_ym % 100 - 1) // 3 AS step, count(*) AS n, median(target / area) AS price
    FROM deals_train
    WHERE target > 0 AND area > 0 AND contract_ym % 100 BETWEEN 1 AND 12 AND contract_ym BETWEEN 200701 AND 202306
    GROUP BY ALL
), quarters AS (
    SELECT region, name, road, unnest(generate_series(min(step), 2023 * 4 + 1)) AS step
    FROM medians GROUP BY region, name, road
)
SELECT q.region, q.name, q.road, (q.step // 4)::INTEGER AS contract_year, (q.step % 4 + 1)::INTEGER AS contract_quarter,
       if(a.step = q.step, a.n, 0) AS sale_count,
       a.price + coalesce((b.price - a.price) * (q.step - a.step) / (b.step - a.step), 0) AS unit_price
FROM quarters AS q
ASOF JOIN medians AS a ON q.region = a.region AND q.name = a.name AND q.road = a.road AND q.step >= a.step
ASOF LEFT JOIN medians AS b ON q.region = b.region AND q.name = b.name AND q.road = b.road AND q.step < b.step
