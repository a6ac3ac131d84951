WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), outcomes AS (
    SELECT unnest(['amount', 'currency', 'description', 'date']) AS comparison_name,
        unnest([abs(abs(amount) - abs(net_amount)) > 0.01, b.currency <> g.currency, b.description <> g.description,
            transaction_date <> posting_date]) AS differs,
        unnest([amount IS NULL, b.currency IS NULL, b.description IS NULL, transaction_date IS NULL]) AS bank_null,
        unnest([net_amount IS NULL, g.currency IS NULL, g.description IS NULL, posting_date IS NULL]) AS ledger_null
    FROM bank_statement b JOIN ledger g USING (reference_number)
)
SELECT comparison_name, count(*) FILTER (NOT differs) AS agreeing, count(*) FILTER (differs) AS differing,
    count(*) FILTER (bank_null AND NOT ledger_null) AS bank_null_only,
    count(*) FILTER (ledger_null AND NOT bank_null) AS ledger_null_only,
    count(*) FILTER (bank_null AND ledger_null) AS both_null,
    differing + bank_null_only + ledger_null_only AS null_safe_discrepancies
FROM (SELECT unnest(['amount', 'currency', 'description', 'date']) AS comparison_name)
LEFT JOIN outcomes USING (comparison_name)
GROUP BY comparison_name
