-- How the trial tree differs from production.
WITH surplus AS (
    SELECT node_name AS name, sum(if(tree = 'trial', 1, -1)) AS n
    FROM (SELECT node_name, tree, unnest(string_split(body, chr(10))) AS line
          FROM repo_nodes WHERE tree IN ('prod', 'trial'))
    WHERE line <> '' GROUP BY node_name, line
), lines AS (
    SELECT name, sum(greatest(n, 0)) AS added, sum(greatest(-n, 0)) AS removed
    FROM surplus GROUP BY name
)
SELECT coalesce(p.node_name, t.node_name) AS node_name,
    CASE WHEN p.node_name IS NULL THEN 'added' WHEN t.node_name IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    list_filter([
        if(p.body IS DISTINCT FROM t.body, 'body', NULL),
        if(p.description IS DISTINCT FROM t.description, 'description', NULL),
        if(p.materialized_as IS DISTINCT FROM t.materialized_as, 'materialized_as', NULL),
        if(p.node_type IS DISTINCT FROM t.node_type, 'node_type', NULL),
        if(p.tags IS DISTINCT FROM t.tags, 'tags', NULL),
        if(p.tests IS DISTINCT FROM t.tests, 'tests', NULL)
    ], lambda name: name IS NOT NULL AND change = 'changed') AS changed_fields,
    coalesce(added, 0)::BIGINT AS lines_added, coalesce(removed, 0)::BIGINT AS lines_removed
FROM (FROM repo_nodes WHERE tree = 'prod') p
FULL JOIN (FROM repo_nodes WHERE tree = 'trial') t ON t.node_name = p.node_name
LEFT JOIN lines ON lines.name = coalesce(p.node_name, t.node_name)
WHERE change <> 'changed' OR len(changed_fields) > 0
