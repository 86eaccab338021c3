-- uses: sale_texts
SELECT column_name, value, count(*) AS value_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS value_rank,
       value = if(column_name = 'filed_on', ' ', '-') AS is_placeholder
FROM sale_texts
WHERE column_name IN ('filed_on', 'deal_type', 'broker_location') AND value IS NOT NULL
GROUP BY column_name, value
