-- uses: listed_sales
SELECT is_test, row_id, matched_by, listed_lon AS lon, listed_lat AS lat
FROM listed_sales
WHERE listed_sales.lon IS NULL
