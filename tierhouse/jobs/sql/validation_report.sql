-- The data tests of the extracts.
WITH results (model, check_name, row_count, failures) AS (
    SELECT 'posting_extracts', 'not_null:amount', count(*),
        (SELECT count(*) - count(amount) FROM posting_extracts)
    FROM posting_extracts
    UNION ALL
    SELECT 'posting_extracts', 'unique:posting_id', count(*),
        (SELECT count(posting_id) FROM (
            SELECT posting_id FROM posting_extracts GROUP BY ALL HAVING count(*) > 1))
    FROM posting_extracts
    UNION ALL
    SELECT 'posting_extracts', 'accepted_values:status', count(*),
        count(*) FILTER (status NOT IN ('BOOKED', 'PENDING', 'REVERSED'))
    FROM posting_extracts
    UNION ALL
    SELECT 'posting_extracts', 'relationships:contract_id', count(*),
        (SELECT count(c.contract_id) FROM posting_extracts c
         ANTI JOIN contract_extracts p ON p.contract_id = c.contract_id)
    FROM posting_extracts
    UNION ALL
    SELECT 'contract_extracts', 'not_null:contract_id', count(*),
        (SELECT count(*) - count(contract_id) FROM contract_extracts)
    FROM contract_extracts
    UNION ALL
    SELECT 'contract_extracts', 'relationships:customer_id', count(*),
        (SELECT count(c.customer_id) FROM contract_extracts c
         ANTI JOIN customer_extracts p ON p.customer_id = c.customer_id)
    FROM contract_extracts
    UNION ALL
    SELECT 'contract_extracts', 'relationships:status_id', count(*),
        (SELECT count(c.status_id) FROM contract_extracts c
         ANTI JOIN enum_codes p ON p.enum_id = c.status_id)
    FROM contract_extracts
    UNION ALL
    SELECT 'customer_extracts', 'unique:row_id', count(*),
        (SELECT count(row_id) FROM (
            SELECT row_id FROM customer_extracts GROUP BY ALL HAVING count(*) > 1))
    FROM customer_extracts
    UNION ALL
    SELECT 'customer_extracts', 'not_null:customer_id', count(*),
        (SELECT count(*) - count(customer_id) FROM customer_extracts)
    FROM customer_extracts
    UNION ALL
    SELECT 'enum_codes', 'unique:enum_id', count(*),
        (SELECT count(enum_id) FROM (
            SELECT enum_id FROM enum_codes GROUP BY ALL HAVING count(*) > 1))
    FROM enum_codes
    UNION ALL
    SELECT 'enum_strings', 'not_null:translated_text', count(*),
        (SELECT count(*) - count(translated_text) FROM enum_strings)
    FROM enum_strings
    UNION ALL
    SELECT 'enum_languages', 'none', count(*),
        NULL
    FROM enum_languages
)
SELECT *,
    CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'untested' END AS status
FROM results
