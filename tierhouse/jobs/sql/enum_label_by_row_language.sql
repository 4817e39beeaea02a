-- Each customer row's segment in the row's own language.
SELECT u.row_id, u.segment_id, u.language_id, coalesce(
    (SELECT min(translated_text) FROM enum_strings s
     WHERE s.text_id = c.text_id AND s.language_id = u.language_id),
    (SELECT min(translated_text) FROM enum_strings s
     WHERE s.text_id = c.text_id AND s.language_id = l.parent_language_id),
    c.description) AS segment
FROM customer_extracts u
LEFT JOIN enum_codes c ON c.enum_id = u.segment_id
LEFT JOIN enum_languages l ON l.language_id = u.language_id
