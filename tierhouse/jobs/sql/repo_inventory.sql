-- Each production node with its inputs, readers and entities.
WITH nodes AS (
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
), served AS (
    SELECT node_name AS name, unnest(tags) AS tag FROM nodes
    UNION ALL
    SELECT src, unnest(tags) FROM edges JOIN nodes ON node_name = dst
)
SELECT node_name, node_type,
    CASE WHEN node_type = 'source' THEN 'bronze'
        WHEN left(node_name, 4) IN ('stg_', 'mas_') THEN 'silver'
        WHEN left(node_name, 2) IN ('d_', 'f_') THEN 'gold' END AS layer,
    (SELECT count(*) FROM edges WHERE dst = node_name) AS input_count,
    (SELECT count(*) FROM edges WHERE src = node_name) AS reader_count,
    (SELECT count(DISTINCT tag) FROM served WHERE name = node_name) AS entity_count,
    (SELECT count(DISTINCT tag) > 1 FROM served WHERE name = node_name) AS is_shared
FROM nodes
