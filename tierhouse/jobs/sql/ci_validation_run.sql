-- The data tests of the contract and customer masters.
WITH contracts AS (
    SELECT * FROM contract_extracts
    QUALIFY row_number() OVER (
        PARTITION BY contract_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), customers AS (
    SELECT * FROM customer_extracts
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, row_id DESC) = 1
), results (model, test_type, column_name, failures) AS (
    SELECT 'mas_contracts', 'unique', 'contract_id',
        (SELECT count(contract_id) FROM (
            SELECT contract_id FROM contracts GROUP BY ALL HAVING count(*) > 1))
    UNION ALL
    SELECT 'mas_contracts', 'not_null', 'customer_id',
        (SELECT count(*) - count(customer_id) FROM contracts)
    UNION ALL
    SELECT 'mas_contracts', 'not_null', 'financed_amount',
        (SELECT count(*) - count(financed_amount) FROM contracts)
    UNION ALL
    SELECT 'mas_contracts', 'accepted_values', 'term_months',
        (SELECT count(*) FROM contracts WHERE term_months NOT IN (12, 24, 36, 48, 60))
    UNION ALL
    SELECT 'mas_contracts', 'relationships', 'customer_id',
        (SELECT count(c.customer_id) FROM contracts c
         ANTI JOIN customers p ON p.customer_id = c.customer_id)
    UNION ALL
    SELECT 'mas_contracts', 'relationships', 'status_id',
        (SELECT count(c.status_id) FROM contracts c
         ANTI JOIN enum_codes p ON p.enum_id = c.status_id)
    UNION ALL
    SELECT 'mas_customers', 'unique', 'customer_id',
        (SELECT count(customer_id) FROM (
            SELECT customer_id FROM customers GROUP BY ALL HAVING count(*) > 1))
    UNION ALL
    SELECT 'mas_customers', 'not_null', 'segment_id',
        (SELECT count(*) - count(segment_id) FROM customers)
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
