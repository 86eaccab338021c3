-- uses: addressed_sales
SELECT full_address,
       if(right(words[3], 1) IN ('동', '가', '로'), array_to_string(words[:2] || words[4:], ' '), full_address)
           AS relaxed_address,
       sale_count
FROM (
    SELECT full_address, regexp_extract_all(full_address, '[^\t-\r\x{85}\p{Z}]+') AS words, count(*) AS sale_count
    FROM addressed_sales WHERE full_address IS NOT NULL GROUP BY full_address
)
