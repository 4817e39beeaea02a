-- Each model's broken references, unusable sources and empty body.
WITH nodes AS (
    SELECT *,
        regexp_replace(coalesce(body, ''), '(?s)\{#.*?#\}', ' ', 'g') AS live,
        list_distinct(regexp_extract_all(
            live, '\{\{\s*ref\s*\(\s*[''"](\w+)[''"]\s*\)\s*\}\}', 1)) AS refs,
        list_distinct(regexp_extract_all(
            live, '\{\{\s*source\s*\(\s*[''"]\w+[''"]\s*,\s*[''"](\w+)[''"]\s*\)\s*\}\}', 1)
        ) AS sources
    FROM repo_nodes
), models AS (
    SELECT tree, node_name AS model, body, refs, sources FROM nodes WHERE node_type = 'model'
)
SELECT tree, model, 'invalid_ref' AS problem, target_name
FROM (SELECT tree, model, unnest(refs) AS target_name FROM models) m
ANTI JOIN nodes n ON n.tree = m.tree AND n.node_name = target_name AND n.node_type = 'model'
UNION ALL
SELECT tree, model, 'undeclared_source', target_name
FROM (SELECT tree, model, unnest(sources) AS target_name FROM models) m
ANTI JOIN nodes n ON n.tree = m.tree AND n.node_name = target_name AND n.node_type = 'source'
UNION ALL
SELECT tree, model, 'absent_table', target_name
FROM (SELECT tree, model, unnest(sources) AS target_name FROM models)
WHERE target_name NOT IN (SELECT table_name FROM catalog_columns WHERE layer = 'bronze')
UNION ALL
SELECT tree, model, 'empty_body', model FROM models
WHERE regexp_full_match(coalesce(body, ''), '[ \t\r\n]*')
