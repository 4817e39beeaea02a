-- The target after three loads by id.
WITH first_run AS (
    SELECT * FROM posting_extracts WHERE process_date <= DATE '2024-03-31'
), second_run AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM posting_extracts
    WHERE process_date <= DATE '2024-06-30'
      AND posting_id > (SELECT coalesce(max(posting_id), 0) FROM first_run)
)
SELECT * FROM second_run
UNION ALL
SELECT * FROM posting_extracts
WHERE posting_id > (SELECT coalesce(max(posting_id), 0) FROM second_run)
