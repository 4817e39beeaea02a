-- How each production model is to be published, and why.
WITH nodes AS (
    SELECT *,
        regexp_replace(coalesce(body, ''), '(?s)\{#.*?#\}', ' ', 'g') AS live,
        list_distinct(regexp_extract_all(
            live, '\{\{\s*ref\s*\(\s*[''"](\w+)[''"]\s*\)\s*\}\}', 1)) AS refs,
        list_distinct(regexp_extract_all(
            live, '\{\{\s*source\s*\(\s*[''"]\w+[''"]\s*,\s*[''"](\w+)[''"]\s*\)\s*\}\}', 1)
        ) AS sources
    FROM repo_nodes WHERE tree = 'prod'
), counted AS (
    SELECT upper(f[1]) AS source_schema, upper(f[2]) AS source_table,
        source_schema || '_' || source_table AS bronze_table, try_cast(f[3] AS BIGINT) AS n
    FROM (SELECT list_transform(string_split(line_text, ','), lambda field: trim(field, ' ')) AS f
          FROM landed_lines WHERE feed = 'table_counts')
    WHERE len(f) = 3 AND regexp_full_match(f[3], '\d{1,18}')
), sized AS (
    SELECT node_name, materialized_as,
        (SELECT max(n) FROM counted WHERE list_contains(sources, bronze_table)) AS source_rows,
        CASE WHEN materialized_as IS NOT NULL THEN 'override'
            WHEN regexp_matches(node_name, '^(f|mas|d)_') THEN 'role'
            WHEN node_name ^@ 'stg_' THEN 'size' END AS rule
    FROM nodes WHERE node_type = 'model'
)
SELECT node_name, source_rows,
    CASE WHEN rule = 'override' THEN materialized_as
        WHEN rule = 'role' THEN if(node_name ^@ 'f_', 'incremental', 'table')
        WHEN rule = 'size' AND source_rows > 10000000 THEN 'table'
        WHEN rule = 'size' AND source_rows <= 10000000 THEN 'view' END AS materialization,
    if(materialization IS NULL, 'undecided', rule) AS reason
FROM sized
