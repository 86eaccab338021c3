-- uses: lookup_addresses, address_requests
SELECT full_address,
       CASE WHEN asked.result = 'hit' THEN 'direct'
            WHEN retried.result = 'hit' THEN 'relaxed'
            WHEN retried.result = 'miss' OR (asked.result = 'miss' AND relaxed_address = full_address) THEN 'failed'
            ELSE 'deferred' END AS outcome,
       coalesce(asked.lon, retried.lon) AS lon, coalesce(asked.lat, retried.lat) AS lat,
       coalesce(asked.replies_used, 0) + coalesce(retried.replies_used, 0) AS replies_used,
       greatest(asked.replied_at, retried.replied_at) AS last_reply_at
FROM lookup_addresses
LEFT JOIN address_requests AS asked ON asked.address = full_address
LEFT JOIN address_requests AS retried
    ON retried.address = if(asked.result = 'miss', nullif(relaxed_address, full_address), NULL)
