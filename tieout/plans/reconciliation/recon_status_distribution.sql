WITH counts AS (
    SELECT 'matched' AS status, count(*) AS records FROM bank_statement JOIN general_ledger USING (reference_number)
    UNION ALL
    SELECT 'missing_in_source1', count(*) FROM general_ledger ANTI JOIN bank_statement USING (reference_number)
    UNION ALL
    SELECT 'missing_in_source2', count(*) FROM bank_statement ANTI JOIN general_ledger USING (reference_number)
)
SELECT *, coalesce(records / nullif(sum(records) OVER (), 0), 0) AS share,
    (sum(records) FILTER (status <> 'matched') OVER ())::BIGINT AS total_missing
FROM counts
