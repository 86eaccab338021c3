-- uses: transport_values
SELECT name, list(measure ORDER BY measure) AS conflicting_columns, any_value(sale_count)::BIGINT AS sale_count
FROM (SELECT name, measure, sum(sale_count) AS sale_count FROM transport_values GROUP BY ALL HAVING count(value) <> 1)
GROUP BY name
