-- The rows of each source table.
SELECT 'SRC_A' AS source_schema, 'POSTING_EXTRACTS' AS source_table, count(*) AS row_count
FROM posting_extracts
UNION ALL
SELECT 'SRC_A' AS source_schema, 'CONTRACT_EXTRACTS' AS source_table, count(*) AS row_count
FROM contract_extracts
UNION ALL
SELECT 'SRC_C' AS source_schema, 'CUSTOMER_EXTRACTS' AS source_table, count(*) AS row_count
FROM customer_extracts
UNION ALL
SELECT 'SRC_B' AS source_schema, 'ENUM_CODES' AS source_table, count(*) AS row_count
FROM enum_codes
UNION ALL
SELECT 'SRC_B' AS source_schema, 'ENUM_STRINGS' AS source_table, count(*) AS row_count
FROM enum_strings
UNION ALL
SELECT 'SRC_B' AS source_schema, 'ENUM_LANGUAGES' AS source_table, count(*) AS row_count
FROM enum_languages
