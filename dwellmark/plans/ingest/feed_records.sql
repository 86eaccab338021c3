-- One row per record of the downloads that are JSON arrays.
SELECT feed, payload_id, position,
       record ->> 'C1_NM' AS category, record ->> 'ITM_NM' AS item, record ->> 'PRD_DE' AS period,
       record ->> 'DT' AS figure
FROM (
    SELECT feed, payload_id, unnest(records) AS record, generate_subscripts(records, 1) AS position
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS records FROM stat_payloads)
)
