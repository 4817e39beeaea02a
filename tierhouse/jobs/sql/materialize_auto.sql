-- How each model of the ledger mart is published, and its size.
WITH postings AS (
    SELECT * FROM posting_extracts
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
)
SELECT 'stg_postings' AS model,
    (SELECT if(count(*) > 10000000, 'table', 'view') FROM posting_extracts) AS materialization,
    count(*) AS row_count
FROM (SELECT DISTINCT * FROM posting_extracts)
UNION ALL
SELECT 'stg_contracts', (SELECT if(count(*) > 10000000, 'table', 'view') FROM contract_extracts),
    count(*)
FROM (SELECT DISTINCT * FROM contract_extracts)
UNION ALL
SELECT 'stg_customers', if(count(*) > 10000000, 'table', 'view'), count(customer_id)
FROM customer_extracts
UNION ALL
SELECT unnest(['mas_customers', 'd_customer']), 'table', count(DISTINCT customer_id)
FROM customer_extracts
UNION ALL
SELECT unnest(['mas_contracts', 'd_contract']), 'table', count(DISTINCT contract_id)
FROM contract_extracts
UNION ALL
SELECT unnest(['mas_postings', 'f_posting']), unnest(['table', 'incremental']), count(*)
FROM postings
UNION ALL
SELECT 'f_contract_month', 'table', count(*)
FROM (SELECT DISTINCT contract_id, date_trunc('month', value_date) FROM postings)
