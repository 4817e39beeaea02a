-- The posting rows that lack a required value.
SELECT posting_id, process_date, list_filter([
    if(amount IS NULL, 'amount', NULL),
    if(contract_id IS NULL, 'contract_id', NULL),
    if(status IS NULL, 'status', NULL),
    if(type_id IS NULL, 'type_id', NULL),
    if(value_date IS NULL, 'value_date', NULL)
], lambda name: name IS NOT NULL) AS missing_columns
FROM posting_extracts
WHERE len(missing_columns) > 0
