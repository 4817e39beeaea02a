-- Where the label fallback ends, per language and code group.
WITH texts AS (
    SELECT text_id, language_id, count(*) AS strings, count(translated_text) AS usable
    FROM enum_strings GROUP BY ALL
), outcomes AS (
    SELECT l.language_id, c.enum_group, own.strings > 1 OR inherited.strings > 1 AS is_repeated,
        CASE WHEN own.usable > 0 THEN 'direct' WHEN inherited.usable > 0 THEN 'parent'
            WHEN c.description IS NOT NULL THEN 'description' ELSE 'none' END AS outcome
    FROM enum_languages l
    JOIN enum_codes c ON true
    LEFT JOIN texts own ON own.text_id = c.text_id AND own.language_id = l.language_id
    LEFT JOIN texts inherited
        ON inherited.text_id = c.text_id AND inherited.language_id = l.parent_language_id
)
SELECT language_id, enum_group, count(*) AS code_count,
    count(*) FILTER (outcome = 'direct') AS direct_count,
    count(*) FILTER (outcome = 'parent') AS parent_count,
    count(*) FILTER (outcome = 'description') AS description_count,
    count(*) FILTER (outcome = 'none') AS unlabelled_count,
    count(*) FILTER (is_repeated) AS repeated_count
FROM outcomes
GROUP BY ALL
