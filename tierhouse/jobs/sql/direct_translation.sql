-- Each code with its strings in the label language.
SELECT enum_id, description, translated_text, s.text_id IS NOT NULL AS matched
FROM enum_codes c
LEFT JOIN enum_strings s ON s.text_id = c.text_id AND s.language_id = 4
