-- By month, what a load by id misses or leaves stale.
WITH postings AS (
    SELECT * FROM posting_extracts
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), rebuilt AS (
    SELECT * FROM posting_extracts
    WHERE process_date <= DATE '2024-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), loaded AS (
    SELECT * FROM rebuilt
    UNION ALL
    (SELECT * FROM posting_extracts
     WHERE posting_id > (SELECT coalesce(max(posting_id), 0) FROM rebuilt)
     QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY process_date) = 1)
)
SELECT date_trunc('month', p.value_date)::DATE AS value_month, count(*) AS posting_count,
    count(*) FILTER (l.posting_id IS NULL) AS missing_count,
    count(*) FILTER (l.process_date <> p.process_date) AS stale_count,
    (coalesce(sum(p.amount), 0) - coalesce(sum(l.amount), 0))::DECIMAL(28, 2) AS amount_gap
FROM postings p
LEFT JOIN loaded l ON l.posting_id = p.posting_id
GROUP BY ALL
