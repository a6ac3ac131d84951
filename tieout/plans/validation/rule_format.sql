WITH counts AS (
    SELECT 'format_currency' AS rule_name, count(*) FILTER (NOT regexp_full_match(currency, '[A-Z]{3}')) AS violations
    FROM bank_statement
    UNION ALL
    SELECT 'format_transaction_id', count(*) FILTER (NOT regexp_full_match(transaction_id, 'TXN[0-9]{9}'))
    FROM bank_statement
    UNION ALL
    SELECT 'format_reference_number', count(*) FILTER (NOT regexp_full_match(reference_number, 'REF\d{5}[A-Z]{2}\d{5}'))
    FROM bank_statement
)
SELECT *, violations = 0 AS passed FROM counts
