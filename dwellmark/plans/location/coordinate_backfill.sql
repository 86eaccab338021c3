-- uses: geocode_addresses
SELECT is_test, row_id,
       if(outcome IN ('direct', 'relaxed'), found.lon, sale.lon) AS lon,
       if(outcome IN ('direct', 'relaxed'), found.lat, sale.lat) AS lat,
       coalesce(outcome, if(sale.lon IS NULL, 'no_address', 'original')) AS source
FROM addressed_sales AS sale LEFT JOIN geocode_addresses AS found USING (full_address)
WHERE outcome IS DISTINCT FROM 'failed'
