-- uses: feed_records
SELECT period::BIGINT AS rate_month,
       CASE WHEN regexp_full_match(figure, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN figure::DOUBLE END AS loanrate
FROM feed_records
WHERE feed = 'rates' AND category = '주택담보대출' AND regexp_full_match(period, '[0-9]{6}')
QUALIFY row_number() OVER (PARTITION BY period ORDER BY payload_id DESC, position DESC) = 1
