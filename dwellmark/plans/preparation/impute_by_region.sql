-- uses: sales
SELECT is_test, row_id,
       coalesce(sales.households, usual.households) AS households, coalesce(sales.parking, usual.parking) AS parking,
       sales.households IS NULL AND usual.households IS NOT NULL AS households_filled,
       sales.parking IS NULL AND usual.parking IS NOT NULL AS parking_filled
FROM sales LEFT JOIN (
    SELECT region, median(households) AS households, median(parking) AS parking FROM deals_train GROUP BY region
) AS usual USING (region)
