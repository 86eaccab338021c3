-- uses: sales
SELECT is_test, row_id, coalesce(sales.parking, intercept + slope * households) AS parking,
       sales.parking IS NULL AND slope * households IS NOT NULL AS filled
FROM sales, (
    SELECT if(count(DISTINCT households) > 1, regr_slope(parking, households), NULL) AS slope,
           regr_intercept(parking, households) AS intercept
    FROM deals_train WHERE parking IS NOT NULL
)
