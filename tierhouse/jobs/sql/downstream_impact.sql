-- The models that each missing source table holds up.
WITH RECURSIVE nodes AS (
    SELECT *,
        regexp_replace(coalesce(body, ''), '(?s)\{#.*?#\}', ' ', 'g') AS live,
        list_distinct(regexp_extract_all(
            live, '\{\{\s*ref\s*\(\s*[''"](\w+)[''"]\s*\)\s*\}\}', 1)) AS refs,
        list_distinct(regexp_extract_all(
            live, '\{\{\s*source\s*\(\s*[''"]\w+[''"]\s*,\s*[''"](\w+)[''"]\s*\)\s*\}\}', 1)
        ) AS sources
    FROM repo_nodes WHERE tree = 'prod'
), edges AS (
    SELECT unnest(list_distinct(refs || sources)) AS src, node_name AS dst
    FROM nodes WHERE node_type = 'model'
), reached (missing_table, model, distance) USING KEY (missing_table, model) AS (
    SELECT src, dst, 1 FROM edges
    WHERE src IN (SELECT unnest(sources) FROM nodes WHERE node_type = 'model')
      AND src NOT IN (SELECT table_name FROM catalog_columns WHERE layer = 'bronze')
    UNION ALL
    SELECT DISTINCT r.missing_table, e.dst, r.distance + 1
    FROM reached r
    JOIN edges e ON e.src = r.model
    ANTI JOIN recurring.reached seen ON seen.missing_table = r.missing_table AND seen.model = e.dst
)
SELECT * FROM reached
