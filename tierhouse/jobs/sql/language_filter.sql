-- The strings of the filter language.
SELECT text_id, language_id, translated_text FROM enum_strings WHERE language_id = 10
