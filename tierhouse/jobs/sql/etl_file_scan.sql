-- The files to migrate, with their role and model name.
WITH active AS (
    SELECT * FROM etl_files
    WHERE right(lower(file_path), 4) IN ('.ktr', '.kjb')
      AND file_path NOT IN (SELECT entry_name FROM registry_entries WHERE entry_type = 'exclusion')
)
SELECT file_path, entity, if(file_path ILIKE '%.ktr', 'transformation', 'job') AS file_kind,
    CASE WHEN stem ^@ 'adq_' THEN 'staging' WHEN stem ^@ 'mas_' THEN 'master'
        WHEN stem ^@ 'd_' THEN 'dimension' WHEN stem ^@ 'f_' THEN 'fact' ELSE 'other' END AS role,
    if(role = 'other', NULL, regexp_replace(stem, '^adq_', 'stg_')) AS model_name
FROM (SELECT *, left(lower(split_part(file_path, '/', -1)), -4) AS stem FROM active)
