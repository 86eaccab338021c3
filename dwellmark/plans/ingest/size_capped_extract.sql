SELECT budget_bytes::BIGINT AS budget_bytes, file_name, line_id,
       (sum(strlen(line_text) + 1) OVER so_far)::BIGINT AS running_bytes
FROM deal_file_lines, (VALUES (1048576), (16384)) AS budgets(budget_bytes)
WINDOW so_far AS (PARTITION BY budget_bytes, file_name ORDER BY line_id)
QUALIFY running_bytes <= budget_bytes OR row_number() OVER so_far = 1
