SELECT row_id, contract_ym, target, ln(1 + target) AS log_target, exp(log_target) - 1 AS restored_target
FROM deals_train
WHERE contract_ym >= 201310 AND target > 0
