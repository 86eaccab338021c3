-- uses: geocode_reply_parse
-- Per address asked: how its request ended, when, and after how many replies.
WITH replayed AS (
    SELECT parsed.*, replied_at, row_number() OVER so_far AS number,
           kind IN ('hit', 'empty', 'error') OR count(*) FILTER (kind = 'network') OVER so_far = 5 AS decides
    FROM geocode_reply_parse AS parsed JOIN geocoder_replies USING (reply_id)
    WINDOW so_far AS (PARTITION BY parsed.address ORDER BY replied_at, reply_id)
)
SELECT address, CASE WHEN NOT decides THEN 'open' WHEN kind = 'hit' THEN 'hit' ELSE 'miss' END AS result,
       lon, lat, replied_at, number AS replies_used
FROM replayed
QUALIFY number = coalesce(
    min(number) FILTER (decides) OVER (PARTITION BY address), count(*) OVER (PARTITION BY address)
)
