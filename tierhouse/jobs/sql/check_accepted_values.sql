-- The statuses and terms outside their allowed sets.
SELECT 'posting_extracts' AS table_name, 'status' AS column_name, status AS bad_value,
    count(*) AS row_count
FROM posting_extracts WHERE status NOT IN ('BOOKED', 'PENDING', 'REVERSED') GROUP BY status
UNION ALL
SELECT 'contract_extracts', 'term_months', term_months::VARCHAR, count(*)
FROM contract_extracts WHERE term_months NOT IN (12, 24, 36, 48, 60) GROUP BY term_months
