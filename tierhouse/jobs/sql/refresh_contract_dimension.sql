-- The contract dimension.
WITH contracts AS (
    SELECT * FROM contract_extracts
    QUALIFY row_number() OVER (
        PARTITION BY contract_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), customers AS (
    SELECT * FROM customer_extracts
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, row_id DESC) = 1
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
SELECT contract_id, c.customer_id, nullif(trim(full_name, ' '), '') AS customer_name,
    (SELECT label FROM labels WHERE enum_id = status_id) AS status,
    (SELECT label FROM labels WHERE enum_id = product_id) AS product,
    (SELECT label FROM labels WHERE enum_id = approval_level_id) AS approval_level,
    start_date, term_months, financed_amount,
    'run-0001' AS run_id, TIMESTAMP '2024-02-03 04:05:06' AS loaded_at
FROM contracts c
LEFT JOIN customers u ON u.customer_id = c.customer_id
