-- uses: listed_sales, address_similarity_match
WITH offers AS (
    SELECT is_test, row_id, part, found.*
    FROM (SELECT is_test, row_id, region, lot, road FROM sales) UNPIVOT (detail FOR part IN (lot, road))
    JOIN address_similarity_match AS found ON address = region || ' ' || detail
    WHERE kind <> 'unmatched'
), closest AS (
    SELECT a.*,
           a.edits = 0 OR if(b.part IS NULL, a.match_count = 1,
               2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) <= 1
           ) AS is_sure
    FROM offers AS a LEFT JOIN offers AS b ON a.is_test = b.is_test AND a.row_id = b.row_id AND a.part <> b.part
    QUALIFY row_number() OVER (PARTITION BY a.is_test, a.row_id ORDER BY a.edits, a.part) = 1
)
SELECT is_test, row_id,
       CASE WHEN listed.matched_by IS NOT NULL THEN 'exact' WHEN is_sure THEN closest.kind
            WHEN NOT is_sure THEN 'ambiguous' ELSE 'unmatched' END AS kind,
       coalesce(listed.matched_by, if(is_sure, part, NULL)) AS matched_by,
       coalesce(listed_lon, if(is_sure, closest.lon, NULL)) AS lon,
       coalesce(listed_lat, if(is_sure, closest.lat, NULL)) AS lat
FROM listed_sales AS listed LEFT JOIN closest USING (is_test, row_id)
WHERE listed.lon IS NULL
