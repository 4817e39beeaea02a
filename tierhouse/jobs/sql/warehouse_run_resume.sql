-- Monthly totals per contract.
WITH postings AS (
    SELECT * FROM posting_extracts
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
)
SELECT contract_id, date_trunc('month', value_date)::DATE AS value_month,
    count(*) AS posting_count, sum(amount)::DECIMAL(28, 2) AS amount_total
FROM postings
GROUP BY ALL
