-- The customers after two merges by key, with what the second did to each.
WITH stored AS (
    SELECT * FROM customer_extracts
    WHERE process_date <= DATE '2024-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, row_id DESC) = 1
), changes AS (
    SELECT * FROM customer_extracts
    WHERE process_date > DATE '2024-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, row_id DESC) = 1
)
SELECT c.*, CASE WHEN s.row_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM changes c LEFT JOIN stored s ON s.customer_id IS NOT DISTINCT FROM c.customer_id
UNION ALL
SELECT s.*, 'kept'
FROM stored s ANTI JOIN changes c ON s.customer_id IS NOT DISTINCT FROM c.customer_id
