-- How a trial of the contract dimension differs from production.
WITH production AS (
    SELECT * FROM contract_extracts
    WHERE process_date <= DATE '2024-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY contract_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), contracts AS (
    SELECT * FROM contract_extracts
    QUALIFY row_number() OVER (
        PARTITION BY contract_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), trial AS (
    SELECT * FROM contracts SEMI JOIN customer_extracts USING (customer_id)
)
SELECT coalesce(p.contract_id, t.contract_id) AS contract_id,
    CASE WHEN p.contract_id IS NULL THEN 'added' WHEN t.contract_id IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    list_filter([
        if(p.approval_level_id IS DISTINCT FROM t.approval_level_id, 'approval_level_id', NULL),
        if(p.customer_id IS DISTINCT FROM t.customer_id, 'customer_id', NULL),
        if(p.financed_amount IS DISTINCT FROM t.financed_amount, 'financed_amount', NULL),
        if(p.product_id IS DISTINCT FROM t.product_id, 'product_id', NULL),
        if(p.start_date IS DISTINCT FROM t.start_date, 'start_date', NULL),
        if(p.status_id IS DISTINCT FROM t.status_id, 'status_id', NULL),
        if(p.term_months IS DISTINCT FROM t.term_months, 'term_months', NULL)
    ], lambda name: name IS NOT NULL AND change = 'changed') AS changed_columns
FROM production p
FULL JOIN trial t ON t.contract_id = p.contract_id
WHERE change <> 'changed' OR len(changed_columns) > 0
