-- uses: sale_numbers, sale_texts
SELECT column_name, count(*) FILTER (hidden) AS placeholder_count, count(*) FILTER (hidden OR absent) AS null_count,
       null_count / count(*) AS null_share, 10 * null_count <= 9 * count(*) AS kept
FROM (
    SELECT column_name, value IS NULL AS absent, false AS hidden FROM sale_numbers
    UNION ALL
    SELECT column_name, value IS NULL, column_name || ':' || value IN ('filed_on: ', 'deal_type:-', 'broker_location:-')
    FROM sale_texts
)
GROUP BY column_name
