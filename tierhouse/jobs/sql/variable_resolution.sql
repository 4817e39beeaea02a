-- Every used or registered variable with its meaning and usage.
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
SELECT coalesce(entry_name, u.variable) AS variable,
    if(entry_name IS NULL, 'unresolved', r.kind) AS kind, mapped_value, layer,
    count(file_path) AS use_count, count(DISTINCT file_path) AS file_count,
    count(DISTINCT entity) AS entity_count
FROM registered r
FULL JOIN uses u ON u.variable = r.entry_name
GROUP BY ALL
