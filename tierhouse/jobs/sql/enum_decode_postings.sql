-- Every posting row joined to the shared lookup.
WITH lookup AS (
    SELECT c.enum_id,
        coalesce(own.translated_text, inherited.translated_text, c.description) AS label
    FROM enum_codes c
    LEFT JOIN (SELECT * FROM enum_strings WHERE language_id = 4) own USING (text_id)
    LEFT JOIN (
        SELECT * FROM enum_strings
        WHERE language_id = (SELECT parent_language_id FROM enum_languages WHERE language_id = 4)
    ) inherited USING (text_id)
)
SELECT posting_id, process_date, type_id, amount, label AS posting_type
FROM posting_extracts
LEFT JOIN lookup ON enum_id = type_id
