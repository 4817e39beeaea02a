-- The customer dimension.
WITH customers AS (
    SELECT * FROM customer_extracts
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, row_id DESC) = 1
), contracts AS (
    SELECT * FROM contract_extracts
    QUALIFY row_number() OVER (
        PARTITION BY contract_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), labels AS (
    SELECT c.*, coalesce(
        (SELECT min(translated_text) FROM enum_strings s
         WHERE s.text_id = c.text_id AND s.language_id = 4),
        (SELECT min(translated_text) FROM enum_strings s
         JOIN enum_languages l ON l.parent_language_id = s.language_id
         WHERE s.text_id = c.text_id AND l.language_id = 4),
        c.description) AS label
    FROM enum_codes c
)
SELECT customer_id, nullif(trim(full_name, ' '), '') AS full_name,
    CASE WHEN regexp_full_match(since, '\d{4}-\d\d-\d\d') AND since >= '0001'
        THEN try_cast(since AS DATE) END AS customer_since,
    (SELECT label FROM labels WHERE enum_id = segment_id) AS segment,
    (SELECT count(*) FROM contracts c WHERE c.customer_id = u.customer_id) AS contract_count,
    'run-0001' AS run_id, TIMESTAMP '2024-02-03 04:05:06' AS loaded_at
FROM (SELECT *, trim(customer_since, ' ') AS since FROM customers) u
