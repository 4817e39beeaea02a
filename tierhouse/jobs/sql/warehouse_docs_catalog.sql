WITH nodes AS (SELECT * FROM repo_nodes WHERE tree = 'prod'),
stored AS (
    SELECT node_name, column_name, min(ordinal) AS ordinal, min(data_type) AS data_type
    FROM nodes JOIN catalog_columns
        ON table_name = upper(node_name) AND (layer = 'bronze') = (node_type = 'source')
    GROUP BY ALL),
tested AS (
    SELECT node_name, lower(test.column_name) AS name,
           list_sort(list(DISTINCT test.test_type)) AS tests
    FROM (SELECT node_name, unnest(tests) AS test FROM nodes)
    WHERE test.column_name IS NOT NULL AND test.test_type IS NOT NULL
    GROUP BY ALL),
listed AS (
    SELECT coalesce(s.node_name, t.node_name) AS node_name, coalesce(s.column_name, t.name) AS name,
           if(s.column_name IS NULL, 'tested_only', 'stored') AS state, ordinal, data_type, t.tests
    FROM stored s FULL JOIN tested t ON s.node_name = t.node_name AND lower(s.column_name) = t.name)
SELECT node_name, name AS column_name, node_type, description, coalesce(state, 'not_stored') AS state,
       ordinal, data_type, coalesce(listed.tests, []) AS tests
FROM nodes LEFT JOIN listed USING (node_name)
