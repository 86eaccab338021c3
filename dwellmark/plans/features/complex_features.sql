-- uses: sales
SELECT is_test, row_id, parking / nullif(households, 0) AS parking_per_household,
       max(floor) OVER (PARTITION BY region, name, road) AS top_floor,
       if(top_floor > 0, floor / top_floor, NULL) AS relative_floor
FROM sales
