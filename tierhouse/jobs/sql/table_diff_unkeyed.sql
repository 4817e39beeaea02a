-- The posting figures that an early and the corrected build hold a different number of times.
WITH postings AS (
    SELECT * FROM posting_extracts
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), both_builds AS (
    SELECT *, false AS is_new FROM posting_extracts WHERE process_date <= DATE '2024-06-30'
    UNION ALL
    SELECT *, true FROM postings
)
SELECT contract_id, type_id, value_date, amount,
    count(*) FILTER (NOT is_new) AS baseline_count, count(*) FILTER (is_new) AS candidate_count,
    if(candidate_count > baseline_count, 'added', 'removed') AS change
FROM both_builds
GROUP BY contract_id, type_id, value_date, amount
HAVING baseline_count <> candidate_count
