-- The size and totals of each model of the ledger mart.
WITH postings AS (
    SELECT * FROM posting_extracts
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), contracts AS (
    SELECT * FROM contract_extracts
    QUALIFY row_number() OVER (
        PARTITION BY contract_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), customers AS (
    SELECT * FROM customer_extracts
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, row_id DESC) = 1
), measures (model, materialization, row_count, amount_total, unmatched_rows) AS (
    SELECT 'stg_customers', 'view', count(customer_id), NULL, 0 FROM customer_extracts
    UNION ALL
    SELECT 'stg_contracts', 'view', count(*), sum(financed_amount), 0
    FROM (SELECT DISTINCT * FROM contract_extracts)
    UNION ALL
    SELECT 'stg_postings', 'view', count(*), sum(amount), 0
    FROM (SELECT DISTINCT * FROM posting_extracts)
    UNION ALL
    SELECT unnest(['mas_customers', 'd_customer']), 'table', count(*), NULL, 0 FROM customers
    UNION ALL
    SELECT 'mas_contracts', 'table', count(*), sum(financed_amount), 0 FROM contracts
    UNION ALL
    SELECT 'mas_postings', 'table', count(*), sum(amount), 0 FROM postings
    UNION ALL
    SELECT 'd_contract', 'table', count(*), sum(financed_amount), count(*) - count(u.row_id)
    FROM contracts LEFT JOIN customers u USING (customer_id)
    UNION ALL
    SELECT 'f_posting', 'incremental', count(*), sum(amount), count(*) - count(c.process_date)
    FROM postings LEFT JOIN contracts c USING (contract_id)
)
SELECT model, if(left(model, 4) IN ('stg_', 'mas_'), 'silver', 'gold') AS layer, materialization,
    row_count, amount_total::DECIMAL(28, 2) AS amount_total, unmatched_rows
FROM measures
