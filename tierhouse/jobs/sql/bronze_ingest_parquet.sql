-- Each typed extract with its bronze name and its size.
WITH sizes (source_table, variable, row_count, distinct_keys, column_count) AS (
    SELECT 'posting_extracts', 'SRC_A_SCHEMA', count(*), count(DISTINCT posting_id),
        (SELECT count(*) FROM (DESCRIBE posting_extracts))::INT
    FROM posting_extracts
    UNION ALL
    SELECT 'contract_extracts', 'SRC_A_SCHEMA', count(*), count(DISTINCT contract_id),
        (SELECT count(*) FROM (DESCRIBE contract_extracts))::INT
    FROM contract_extracts
    UNION ALL
    SELECT 'customer_extracts', 'SRC_C_SCHEMA', count(*), count(DISTINCT row_id),
        (SELECT count(*) FROM (DESCRIBE customer_extracts))::INT
    FROM customer_extracts
    UNION ALL
    SELECT 'enum_codes', 'SRC_B_SCHEMA', count(*), count(DISTINCT enum_id),
        (SELECT count(*) FROM (DESCRIBE enum_codes))::INT
    FROM enum_codes
    UNION ALL
    SELECT 'enum_strings', 'SRC_B_SCHEMA', count(*), count(DISTINCT text_id),
        (SELECT count(*) FROM (DESCRIBE enum_strings))::INT
    FROM enum_strings
    UNION ALL
    SELECT 'enum_languages', 'SRC_B_SCHEMA', count(*), count(DISTINCT language_id),
        (SELECT count(*) FROM (DESCRIBE enum_languages))::INT
    FROM enum_languages
)
SELECT source_table, variable,
    coalesce(mapped_value || '_', '') || upper(source_table) AS bronze_table,
    row_count, distinct_keys, column_count
FROM sizes
LEFT JOIN registry_entries ON entry_name = variable AND entry_type = 'variable'
