-- The business keys that several rows hold.
SELECT 'posting_extracts' AS table_name, posting_id::VARCHAR AS key_value,
    count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM posting_extracts t WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
UNION ALL
SELECT 'contract_extracts' AS table_name, contract_id::VARCHAR AS key_value,
    count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM contract_extracts t WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
UNION ALL
SELECT 'customer_extracts' AS table_name, customer_id::VARCHAR AS key_value,
    count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM customer_extracts t WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
UNION ALL
SELECT 'enum_strings' AS table_name, text_id || '|' || language_id AS key_value,
    count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM enum_strings t WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
