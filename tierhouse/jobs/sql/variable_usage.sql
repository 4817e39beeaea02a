-- How often each file uses each variable.
WITH active AS (
    SELECT * FROM etl_files
    WHERE right(lower(file_path), 4) IN ('.ktr', '.kjb')
      AND file_path NOT IN (SELECT entry_name FROM registry_entries WHERE entry_type = 'exclusion')
), uses AS (
    SELECT file_path, entity, unnest(regexp_extract_all(content, '\$\{([\w.]+)\}', 1)) AS variable
    FROM active
)
SELECT variable, file_path, entity, count(*) AS use_count,
    count(*) OVER (PARTITION BY variable) AS file_count
FROM uses
GROUP BY variable, file_path, entity
