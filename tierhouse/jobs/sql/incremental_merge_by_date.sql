-- The contracts after a full load and a merge of recent changes.
WITH stored AS (
    SELECT * FROM contract_extracts
    WHERE process_date <= DATE '2024-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY contract_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), changes AS (
    SELECT * FROM contract_extracts
    WHERE changed_at >= TIMESTAMP '2024-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY contract_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
)
SELECT contract_id, customer_id, status_id, product_id, approval_level_id, start_date,
    term_months, financed_amount, changed_at, process_date
FROM (FROM changes UNION ALL FROM stored ANTI JOIN changes USING (contract_id))
