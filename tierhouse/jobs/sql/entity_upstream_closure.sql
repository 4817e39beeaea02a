-- All that each entity's models need.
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
), needed (entity, node_name, distance) USING KEY (entity, node_name) AS (
    SELECT unnest(list_distinct(tags)), node_name, 0 FROM nodes WHERE node_type = 'model'
    UNION ALL
    SELECT DISTINCT n.entity, e.src, n.distance + 1
    FROM needed n
    JOIN edges e ON e.dst = n.node_name
    ANTI JOIN recurring.needed seen ON seen.entity = n.entity AND seen.node_name = e.src
)
SELECT entity, node_name, coalesce(node_type, 'unknown') AS node_type, distance
FROM needed
LEFT JOIN nodes USING (node_name)
