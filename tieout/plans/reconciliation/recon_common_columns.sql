SELECT 'discrepancy' AS status, reference, transaction_id, account,
    if(s.amount <> k.amount, ['amount'], [])
        || if(s.description <> k.description, ['description'], [])
        || if(s.entry_date <> k.entry_date, ['entry_date'], []) AS differing_columns
FROM cash_statement s JOIN cash_book k USING (reference)
WHERE len(differing_columns) > 0
UNION ALL
SELECT 'missing_in_source1', reference, NULL, account, [] FROM cash_book ANTI JOIN cash_statement USING (reference)
UNION ALL
SELECT 'missing_in_source2', reference, transaction_id, NULL, []
FROM cash_statement ANTI JOIN cash_book USING (reference)
