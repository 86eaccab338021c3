-- uses: sales
SELECT *, CASE WHEN lon IS NOT NULL THEN NULL
               WHEN regexp_matches(road, '[^\t-\r\x{85}\p{Z}]') THEN region || ' ' || road
               WHEN regexp_matches(lot, '[^\t-\r\x{85}\p{Z}]') THEN region || ' ' || lot END AS full_address
FROM sales
