-- Each entity's migration state.
WITH active AS (
    SELECT * FROM etl_files
    WHERE right(lower(file_path), 4) IN ('.ktr', '.kjb')
      AND file_path NOT IN (SELECT entry_name FROM registry_entries WHERE entry_type = 'exclusion')
), last_events AS (
    SELECT * FROM migration_events
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY logged_at DESC, event_id DESC) = 1
), progress AS (
    SELECT entity, run_id, list(stage) AS done FROM migration_events
    WHERE status = 'completed' GROUP BY ALL
), entities AS (
    SELECT *, list_filter(
        ['parse', 'analyze', 'dependencies', 'translate', 'write_models', 'validate'],
        lambda name: NOT list_contains(coalesce(done, []), name)) AS to_do
    FROM (SELECT entity FROM active UNION SELECT entity FROM migration_events)
    LEFT JOIN last_events USING (entity)
    LEFT JOIN progress USING (entity, run_id)
)
SELECT entity,
    CASE WHEN status IS NULL THEN 'not_started' WHEN status IN ('paused', 'failed') THEN status
        WHEN status = 'completed' AND stage = 'validate' THEN status
        ELSE 'in_progress' END AS state,
    run_id AS last_run_id, logged_at AS last_event_at,
    (6 - len(to_do))::INT AS stages_completed, to_do[1] AS next_stage,
    (SELECT count(*) FROM active a
     WHERE a.entity = e.entity AND coalesce(a.modified_at > e.logged_at, true)) AS changed_files
FROM entities e
