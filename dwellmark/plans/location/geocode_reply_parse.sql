WITH parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN json_extract(body, '$.documents') END AS documents,
           documents ->> '$[0].x' AS x, documents ->> '$[0].y' AS y
    FROM geocoder_replies
)
SELECT reply_id, address,
       CASE WHEN http_status IS NULL THEN 'network'
            WHEN http_status IN (403, 429) THEN 'quota'
            WHEN documents::VARCHAR = '[]' THEN 'empty'
            WHEN regexp_full_match(x || ' ' || y || ' ', '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+) ){2}') THEN 'hit'
            ELSE 'error' END AS kind,
       if(kind = 'hit', try_cast(x AS DOUBLE), NULL) AS lon,
       if(kind = 'hit', try_cast(y AS DOUBLE), NULL) AS lat
FROM parsed
