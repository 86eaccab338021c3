WITH months AS (
    SELECT contract_ym, count(*) AS sale_count, ntile(6) OVER (ORDER BY contract_ym) AS block
    FROM deals_train GROUP BY contract_ym
)
SELECT fold::INTEGER AS fold, max(contract_ym) FILTER (block <= fold) AS train_to,
       min(contract_ym) FILTER (block = fold + 1) AS valid_from, max(contract_ym) FILTER (block = fold + 1) AS valid_to,
       (sum(sale_count) FILTER (block <= fold))::BIGINT AS train_rows,
       (sum(sale_count) FILTER (block = fold + 1))::BIGINT AS valid_rows
FROM months, range(1, 6) AS folds(fold)
GROUP BY fold
HAVING valid_rows > 0
