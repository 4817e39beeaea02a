-- Amounts posted since 2024 by product and segment label.
WITH postings AS (
    SELECT * FROM posting_extracts
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), contracts AS (
    SELECT * FROM contract_extracts
    QUALIFY row_number() OVER (
        PARTITION BY contract_id ORDER BY changed_at DESC NULLS LAST, process_date DESC) = 1
), customers AS (
    SELECT * FROM customer_extracts
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, row_id DESC) = 1
), labels AS (
    SELECT c.*, coalesce(
        (SELECT min(translated_text) FROM enum_strings s
         WHERE s.text_id = c.text_id AND s.language_id = 4),
        (SELECT min(translated_text) FROM enum_strings s
         JOIN enum_languages l ON l.parent_language_id = s.language_id
         WHERE s.text_id = c.text_id AND l.language_id = 4),
        c.description) AS label
    FROM enum_codes c
)
SELECT product.label AS product, segment.label AS segment,
    count(*) AS posting_count, sum(amount)::DECIMAL(28, 2) AS amount_total
FROM postings
LEFT JOIN contracts USING (contract_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN labels product ON product.enum_id = product_id
LEFT JOIN labels segment ON segment.enum_id = segment_id
WHERE value_date >= DATE '2024-01-01'
GROUP BY ALL
