-- What is built and what is skipped while the customers are missing.
WITH postings AS (
    SELECT * FROM posting_extracts
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
)
SELECT 'stg_postings' AS model, 'built' AS status, NULL::INT AS distance, count(*) AS row_count
FROM (SELECT DISTINCT * FROM posting_extracts)
UNION ALL
SELECT 'stg_contracts', 'built', NULL, count(*) FROM (SELECT DISTINCT * FROM contract_extracts)
UNION ALL
SELECT 'mas_postings', 'built', NULL, count(*) FROM postings
UNION ALL
SELECT 'mas_contracts', 'built', NULL, count(DISTINCT contract_id) FROM contract_extracts
UNION ALL
SELECT 'f_contract_month', 'built', NULL, count(*)
FROM (SELECT DISTINCT contract_id, date_trunc('month', value_date) FROM postings)
UNION ALL
SELECT unnest(['stg_customers', 'mas_customers', 'd_customer', 'd_contract', 'f_posting']),
    'skipped', unnest([1, 2, 3, 4, 5]), NULL
