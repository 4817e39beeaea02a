-- The three registered names nearest to each unknown variable.
WITH active AS (
    SELECT * FROM etl_files
    WHERE right(lower(file_path), 4) IN ('.ktr', '.kjb')
      AND file_path NOT IN (SELECT entry_name FROM registry_entries WHERE entry_type = 'exclusion')
), uses AS (
    SELECT file_path, entity, unnest(regexp_extract_all(content, '\$\{([\w.]+)\}', 1)) AS variable
    FROM active
), registered AS (
    SELECT * FROM registry_entries WHERE entry_type = 'variable'
), scored AS (
    SELECT variable, entry_name AS suggestion, mapped_value,
        1 - levenshtein(upper(variable), upper(entry_name))
            / greatest(length(variable), length(entry_name)) AS score
    FROM (SELECT variable FROM uses EXCEPT SELECT entry_name FROM registered), registered
)
SELECT variable,
    row_number() OVER (PARTITION BY variable ORDER BY score DESC, suggestion)::INT
        AS suggestion_rank,
    suggestion, mapped_value, score
FROM scored
QUALIFY suggestion_rank <= 3
