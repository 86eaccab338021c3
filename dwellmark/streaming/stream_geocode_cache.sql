-- uses: geocode_reply_parse
SELECT address, lon, lat, if(kind = 'hit', reply_id, NULL) AS hit_reply_id,
       count(*) OVER (PARTITION BY address) AS reply_count, count(lon) OVER (PARTITION BY address) AS hit_count
FROM geocode_reply_parse JOIN geocoder_replies USING (reply_id, address)
QUALIFY row_number() OVER (PARTITION BY address ORDER BY kind <> 'hit', replied_at, reply_id) = 1
