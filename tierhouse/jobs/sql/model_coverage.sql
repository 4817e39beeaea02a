-- How many of each entity's models are documented and tested.
WITH models AS (
    SELECT unnest(if(len(list_distinct(tags)) > 0, list_distinct(tags), ['(untagged)'])) AS entity,
        regexp_matches(description, '[^ \t\r\n]') AS is_documented,
        coalesce(len(list_distinct(list_filter(tests, lambda t: t.test_type IS NOT NULL))), 0) AS n
    FROM repo_nodes WHERE tree = 'prod' AND node_type = 'model'
)
SELECT entity, count(*) AS model_count, count(*) FILTER (is_documented) AS documented_count,
    count(*) FILTER (n > 0) AS tested_count, sum(n)::BIGINT AS test_count,
    documented_count = model_count AND tested_count = model_count AS meets_targets
FROM models
GROUP BY entity
