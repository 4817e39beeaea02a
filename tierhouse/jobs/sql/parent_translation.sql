-- Each code with its strings in the parent of the label language.
WITH codes AS (
    SELECT *, (SELECT parent_language_id FROM enum_languages WHERE language_id = 4) AS parent
    FROM enum_codes
)
SELECT enum_id, parent AS parent_language_id, translated_text
FROM codes c
LEFT JOIN enum_strings s ON s.text_id = c.text_id AND s.language_id = c.parent
