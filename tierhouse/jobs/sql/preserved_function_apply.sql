-- Monthly share, worked out in whole cents, and fiscal period of each contract row.
SELECT contract_id, process_date,
    CASE WHEN term_months > 0 THEN
        (sign(financed_amount)
            * (((abs(financed_amount)::DECIMAL(28, 2) * 200)::HUGEINT + term_months)
                // (2 * term_months::HUGEINT)))::DECIMAL(28, 0) * 0.01
    END::DECIMAL(18, 2) AS monthly_share,
    strftime(start_date, '%Y') || '-Q' || quarter(start_date) AS fiscal_period
FROM contract_extracts
