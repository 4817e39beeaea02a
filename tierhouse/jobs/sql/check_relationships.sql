-- The foreign keys that have no parent row.
SELECT 'posting_extracts' AS table_name, 'contract_id' AS column_name,
    c.contract_id AS missing_key, count(*) AS row_count
FROM posting_extracts c ANTI JOIN contract_extracts p ON p.contract_id = c.contract_id
WHERE missing_key IS NOT NULL GROUP BY missing_key
UNION ALL
SELECT 'posting_extracts' AS table_name, 'type_id' AS column_name,
    c.type_id AS missing_key, count(*) AS row_count
FROM posting_extracts c ANTI JOIN enum_codes p ON p.enum_id = c.type_id
WHERE missing_key IS NOT NULL GROUP BY missing_key
UNION ALL
SELECT 'contract_extracts' AS table_name, 'customer_id' AS column_name,
    c.customer_id AS missing_key, count(*) AS row_count
FROM contract_extracts c ANTI JOIN customer_extracts p ON p.customer_id = c.customer_id
WHERE missing_key IS NOT NULL GROUP BY missing_key
UNION ALL
SELECT 'customer_extracts' AS table_name, 'language_id' AS column_name,
    c.language_id AS missing_key, count(*) AS row_count
FROM customer_extracts c ANTI JOIN enum_languages p ON p.language_id = c.language_id
WHERE missing_key IS NOT NULL GROUP BY missing_key
UNION ALL
SELECT 'enum_strings' AS table_name, 'text_id' AS column_name,
    c.text_id AS missing_key, count(*) AS row_count
FROM enum_strings c ANTI JOIN enum_codes p ON p.text_id = c.text_id
WHERE missing_key IS NOT NULL GROUP BY missing_key
