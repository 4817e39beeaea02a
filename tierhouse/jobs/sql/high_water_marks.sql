-- The greatest id and dates of each daily extract.
SELECT 'posting_extracts' AS table_name, coalesce(max(posting_id), 0) AS max_id,
    max(changed_at) AS max_changed_at, max(process_date) AS max_process_date
FROM posting_extracts
UNION ALL
SELECT 'contract_extracts' AS table_name, coalesce(max(contract_id), 0) AS max_id,
    max(changed_at) AS max_changed_at, max(process_date) AS max_process_date
FROM contract_extracts
UNION ALL
SELECT 'customer_extracts' AS table_name, coalesce(max(customer_id), 0) AS max_id,
    max(changed_at) AS max_changed_at, max(process_date) AS max_process_date
FROM customer_extracts
