-- The kinds of failure that several entities met.
WITH failures AS (
    SELECT *, EXISTS (
        SELECT 1 FROM migration_events c
        WHERE c.run_id = f.run_id AND c.stage = f.stage AND c.status = 'completed'
          AND (c.logged_at, c.event_id) > (f.logged_at, f.event_id)) AS is_cured,
        regexp_replace(split_part(message, chr(10), 1), '''[^'']*''', '?', 'g') AS unnamed
    FROM (SELECT DISTINCT * FROM migration_events) f
    WHERE status = 'failed' AND message IS NOT NULL
)
SELECT trim(regexp_replace(lower(regexp_replace(unnamed, '[0-9]+', '0', 'g')), ' +', ' ', 'g'), ' ')
        AS pattern,
    count(*) AS failure_count, count(DISTINCT entity) AS entity_count,
    count(*) FILTER (is_cured) AS cured_count,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM failures
GROUP BY ALL
HAVING entity_count > 1
