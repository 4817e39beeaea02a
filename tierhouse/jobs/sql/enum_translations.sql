-- The shared lookup, in which repeated strings repeat their code.
SELECT c.enum_id, coalesce(own.translated_text, inherited.translated_text, c.description) AS label
FROM enum_codes c
LEFT JOIN (SELECT * FROM enum_strings WHERE language_id = 4) own USING (text_id)
LEFT JOIN (
    SELECT * FROM enum_strings
    WHERE language_id = (SELECT parent_language_id FROM enum_languages WHERE language_id = 4)
) inherited USING (text_id)
