-- Customers with trimmed and typed columns, and the casts that failed.
WITH cleaned AS (
    SELECT row_id, customer_id,
        nullif(trim(full_name, ' '), '') AS customer_name,
        nullif(trim(customer_since, ' '), '') AS since,
        nullif(trim(credit_limit, ' '), '') AS credit
    FROM customer_extracts
)
SELECT row_id, customer_id, customer_name,
    CASE WHEN regexp_full_match(since, '\d{4}-\d\d-\d\d') AND since >= '0001'
        THEN try_cast(since AS DATE) END AS since_date,
    CASE WHEN regexp_full_match(credit, '[+-]?\d+(\.\d+)?')
        THEN try_cast(credit AS DECIMAL(18, 2)) END AS credit_amount,
    list_filter([
        CASE WHEN credit IS NOT NULL AND credit_amount IS NULL THEN 'credit_limit' END,
        CASE WHEN since IS NOT NULL AND since_date IS NULL THEN 'customer_since' END
    ], lambda name: name IS NOT NULL) AS failed_casts
FROM cleaned
