-- The share of each role's models that has each test.
WITH models AS (
    SELECT node_name, tests,
        CASE WHEN node_name ^@ 'stg_' THEN 'staging' WHEN node_name ^@ 'mas_' THEN 'master'
            WHEN node_name ^@ 'd_' THEN 'dimension' WHEN node_name ^@ 'f_' THEN 'fact'
            ELSE 'other' END AS role,
        count(*) OVER (PARTITION BY role) AS role_size
    FROM repo_nodes WHERE tree = 'prod' AND node_type = 'model'
)
SELECT role, test.test_type, test.column_name, count(DISTINCT node_name) AS model_count,
    model_count / any_value(role_size) AS share
FROM (SELECT *, unnest(tests) AS test FROM models)
WHERE test.test_type IS NOT NULL
GROUP BY role, test.test_type, test.column_name
