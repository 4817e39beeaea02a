-- The contracts changed after a target's last change. An empty target passes none.
SELECT 'loaded' AS target_state, contract_id, changed_at, process_date FROM contract_extracts
WHERE changed_at > (
    SELECT max(changed_at) FROM contract_extracts WHERE process_date <= DATE '2024-06-30')
UNION ALL
SELECT 'missing', contract_id, changed_at, process_date FROM contract_extracts
