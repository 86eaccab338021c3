-- uses: geocode_addresses
SELECT is_test, row_id, full_address, coalesce(outcome, 'no_address') AS reason, reason = 'failed' AS removed
FROM addressed_sales AS sale LEFT JOIN geocode_addresses USING (full_address)
WHERE sale.lon IS NULL AND reason NOT IN ('direct', 'relaxed')
