-- The postings after a full load and a merge of new ids and recent changes.
WITH stored AS (
    SELECT * FROM posting_extracts
    WHERE process_date <= DATE '2024-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), changes AS (
    SELECT * FROM posting_extracts
    WHERE posting_id > (SELECT coalesce(max(posting_id), 0) FROM stored)
       OR changed_at >= TIMESTAMP '2024-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
)
SELECT *, date_trunc('month', value_date)::DATE AS value_month
FROM (FROM changes UNION ALL FROM stored ANTI JOIN changes USING (posting_id))
