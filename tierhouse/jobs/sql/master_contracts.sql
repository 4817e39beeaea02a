-- Each contract with its customer's segment, end date and ledger totals.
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
)
SELECT c.contract_id, c.customer_id, u.segment_id,
    CASE WHEN c.term_months BETWEEN date_diff('month', c.start_date, DATE '0001-01-01')
            AND date_diff('month', c.start_date, DATE '9999-12-31')
        THEN (c.start_date + to_months(c.term_months))::DATE END AS end_date,
    count(p.posting_id) AS posting_count,
    coalesce(sum(p.amount) FILTER (p.status = 'BOOKED'), 0)::DECIMAL(28, 2) AS booked_amount,
    max(p.value_date) AS last_value_date
FROM contracts c
LEFT JOIN customers u USING (customer_id)
LEFT JOIN postings p USING (contract_id)
GROUP BY ALL
