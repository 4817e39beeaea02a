-- Position, type, nulls and distinct values of every column of the daily extracts.
WITH counts AS (
    SELECT 'posting_extracts' AS table_name, name AS column_name, value AS n FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
                 FROM posting_extracts) ON COLUMNS(*))
    UNION ALL
    SELECT 'contract_extracts' AS table_name, name AS column_name, value AS n FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
                 FROM contract_extracts) ON COLUMNS(*))
    UNION ALL
    SELECT 'customer_extracts' AS table_name, name AS column_name, value AS n FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
                 FROM customer_extracts) ON COLUMNS(*))
)
SELECT table_name, column_name, ordinal_position::INT AS ordinal,
    CASE c.data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(c.data_type) END AS data_type,
    n[1] AS row_count, n[1] - n[2] AS null_count, n[3] AS distinct_count
FROM counts
JOIN information_schema.columns c USING (table_name, column_name)
