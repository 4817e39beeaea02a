-- Exclusions that name no file, and active files that use a deprecated variable.
WITH active AS (
    SELECT * FROM etl_files
    WHERE right(lower(file_path), 4) IN ('.ktr', '.kjb')
      AND file_path NOT IN (SELECT entry_name FROM registry_entries WHERE entry_type = 'exclusion')
), uses AS (
    SELECT file_path, entity, unnest(regexp_extract_all(content, '\$\{([\w.]+)\}', 1)) AS variable
    FROM active
), registered AS (
    SELECT * FROM registry_entries WHERE entry_type = 'variable'
)
SELECT DISTINCT file_path, 'uses_deprecated' AS finding, variable
FROM uses JOIN registered ON entry_name = variable AND kind = 'deprecated'
UNION ALL
SELECT entry_name, 'no_such_file', NULL FROM registry_entries
WHERE entry_type = 'exclusion' AND entry_name NOT IN (SELECT file_path FROM etl_files)
