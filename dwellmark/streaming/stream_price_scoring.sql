-- uses: line_predictions
SELECT row_id, price AS predicted_price
FROM deals_test LEFT JOIN (FROM line_predictions WHERE purpose = 'all' AND is_test = 1) USING (row_id)
