-- The postings above the id mark of a loaded and of an empty target.
SELECT 'loaded' AS target_state, posting_id, process_date, amount FROM posting_extracts
WHERE posting_id > (
    SELECT coalesce(max(posting_id), 0) FROM posting_extracts
    WHERE process_date <= DATE '2024-06-30')
UNION ALL
SELECT 'empty', posting_id, process_date, amount FROM posting_extracts WHERE posting_id > 0
