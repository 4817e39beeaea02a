-- Every posting version with its dimension keys and the run that loaded it.
WITH contracts AS (
    SELECT * FROM contract_extracts
    QUALIFY row_number() OVER (
        PARTITION BY contract_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), customers AS (
    SELECT * FROM customer_extracts
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, row_id DESC) = 1
)
SELECT p.posting_id, p.process_date, strftime(p.value_date, '%Y%m%d')::INT AS date_key,
    c.contract_id AS contract_key, u.customer_id AS customer_key, p.amount,
    if(p.process_date <= DATE '2024-06-30', 'run-0001', 'run-0002') AS run_id,
    if(run_id = 'run-0001', '2024-07-01 04:05:06', '2025-01-01 16:05:06')::TIMESTAMP AS loaded_at,
    strftime(loaded_at, '%Y%m%d_%H%M%S') AS run_stamp
FROM (SELECT DISTINCT * FROM posting_extracts) p
LEFT JOIN contracts c ON c.contract_id = p.contract_id
LEFT JOIN customers u ON u.customer_id = c.customer_id
