-- The two approval keys that differ only in case.
WITH approvals AS MATERIALIZED (
    SELECT line_text AS line FROM landed_lines WHERE feed = 'approvals' AND json_valid(line_text)
)
SELECT try_cast(line ->> '$.approval_id' AS BIGINT) AS approval_id,
    nullif(trim(line ->> '$.STATUS', ' '), '') AS decision,
    nullif(trim(line ->> '$.status', ' '), '') AS workflow_state
FROM approvals
WHERE json_type(line, '$.approval_id') IN ('BIGINT', 'UBIGINT') AND approval_id IS NOT NULL
