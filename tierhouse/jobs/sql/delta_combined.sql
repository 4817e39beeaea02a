-- The postings with a new id or a recent change.
SELECT posting_id, process_date,
    posting_id > (
        SELECT coalesce(max(posting_id), 0) FROM posting_extracts
        WHERE process_date <= DATE '2024-06-30') AS has_new_id,
    coalesce(changed_at >= TIMESTAMP '2024-06-30', false) AS changed_recently
FROM posting_extracts
WHERE has_new_id OR changed_recently
