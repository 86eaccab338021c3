-- uses: resolved_transport_profile
WITH placed AS (
    SELECT is_test, row_id, sales.name, district, neighbourhood, coalesce(role, 'unplaced') AS own_role,
           complex_no AS own_complex
    FROM sales LEFT JOIN complex_resolution USING (is_test, row_id)
), homes AS (
    SELECT name, district, neighbourhood, own_complex AS home
    FROM placed WHERE own_complex IS NOT NULL
    GROUP BY name, district, neighbourhood, own_complex
    QUALIFY row_number() OVER (PARTITION BY name, district, neighbourhood ORDER BY count(*) DESC, own_complex) = 1
), assigned AS (
    SELECT is_test, row_id, name,
           if(own_role = 'unplaced' AND home IS NOT NULL, 'adopted', own_role) AS role,
           if(own_role = 'unplaced', home, own_complex) AS complex_no
    FROM placed LEFT JOIN homes USING (name, district, neighbourhood)
)
SELECT assigned.*, shared.* EXCLUDE (name, complex_no, complex_sales)
FROM assigned JOIN resolved_transport_profile AS shared USING (name, complex_no)
UNION ALL
SELECT assigned.*, own.* EXCLUDE (is_test, row_id, name)
FROM assigned LEFT JOIN geocoded_transport_features AS own USING (is_test, row_id)
WHERE complex_no IS NULL
