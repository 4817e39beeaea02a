-- The contracts that a date bound passes on an incremental and on a first run.
SELECT 'loaded' AS target_state, contract_id, changed_at, process_date FROM contract_extracts
WHERE changed_at >= TIMESTAMP '2024-06-30'
UNION ALL
SELECT 'missing', contract_id, changed_at, process_date FROM contract_extracts
