-- uses: sale_texts
WITH modes AS (
    SELECT column_name, value FROM sale_texts WHERE is_test = 0 AND value IS NOT NULL GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
), filled AS (
    SELECT is_test, row_id, list_count([management_type, heating_type, corridor_type]) AS given,
           coalesce(management_type, (SELECT value FROM modes WHERE column_name = 'management_type'))
               AS management_type,
           coalesce(heating_type, (SELECT value FROM modes WHERE column_name = 'heating_type')) AS heating_type,
           coalesce(corridor_type, (SELECT value FROM modes WHERE column_name = 'corridor_type')) AS corridor_type
    FROM sales
)
SELECT * EXCLUDE (given), (list_count([management_type, heating_type, corridor_type]) - given)::INTEGER AS filled_count
FROM filled
