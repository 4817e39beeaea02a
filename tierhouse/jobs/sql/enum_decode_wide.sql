-- Each contract with the labels of all its codes.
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
SELECT contract_id,
    (SELECT label FROM labels WHERE enum_id = status_id) AS status,
    (SELECT label FROM labels WHERE enum_id = product_id) AS product,
    (SELECT label FROM labels WHERE enum_id = approval_level_id) AS approval_level,
    (SELECT label FROM labels WHERE enum_id = attr01_id) AS attr01,
    (SELECT label FROM labels WHERE enum_id = attr02_id) AS attr02,
    (SELECT label FROM labels WHERE enum_id = attr03_id) AS attr03,
    (SELECT label FROM labels WHERE enum_id = attr04_id) AS attr04,
    (SELECT label FROM labels WHERE enum_id = attr05_id) AS attr05,
    (SELECT label FROM labels WHERE enum_id = attr06_id) AS attr06,
    (SELECT label FROM labels WHERE enum_id = attr07_id) AS attr07,
    (SELECT label FROM labels WHERE enum_id = attr08_id) AS attr08,
    (SELECT label FROM labels WHERE enum_id = attr09_id) AS attr09,
    (SELECT label FROM labels WHERE enum_id = attr10_id) AS attr10,
    (SELECT label FROM labels WHERE enum_id = attr11_id) AS attr11,
    (SELECT label FROM labels WHERE enum_id = attr12_id) AS attr12,
    (SELECT label FROM labels WHERE enum_id = attr13_id) AS attr13,
    (SELECT label FROM labels WHERE enum_id = attr14_id) AS attr14,
    (SELECT label FROM labels WHERE enum_id = attr15_id) AS attr15,
    (SELECT label FROM labels WHERE enum_id = attr16_id) AS attr16,
    (SELECT label FROM labels WHERE enum_id = attr17_id) AS attr17,
    (SELECT label FROM labels WHERE enum_id = attr18_id) AS attr18,
    (SELECT label FROM labels WHERE enum_id = attr19_id) AS attr19,
    (SELECT label FROM labels WHERE enum_id = attr20_id) AS attr20,
    (SELECT label FROM labels WHERE enum_id = attr21_id) AS attr21,
    (SELECT label FROM labels WHERE enum_id = attr22_id) AS attr22
FROM contracts
