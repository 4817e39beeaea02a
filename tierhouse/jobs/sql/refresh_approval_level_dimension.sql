-- The approval level dimension.
WITH contracts AS (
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
SELECT enum_id AS approval_level_id, label,
    (SELECT min(translated_text) FROM enum_strings s
     WHERE s.text_id = l.text_id AND s.language_id = 10) AS local_label,
    (SELECT count(*) FROM contracts c WHERE c.approval_level_id = l.enum_id) AS contract_count,
    'run-0001' AS run_id, TIMESTAMP '2024-02-03 04:05:06' AS loaded_at
FROM labels l
WHERE enum_group = 'approval_level'
