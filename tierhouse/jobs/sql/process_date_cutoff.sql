-- The contracts as known at the cutoff, with their number of versions.
WITH contracts AS (
    SELECT * FROM contract_extracts
    WHERE process_date <= DATE '2024-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY contract_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
)
SELECT contract_id, customer_id, status_id, product_id, approval_level_id, start_date,
    term_months, financed_amount, changed_at, process_date,
    (SELECT count(DISTINCT e.process_date) FROM contract_extracts e
     WHERE e.contract_id = c.contract_id AND e.process_date <= DATE '2024-06-30') AS version_count
FROM contracts c
