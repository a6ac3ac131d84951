WITH facts AS (
    SELECT entry_date, 'line' AS kind FROM cash_statement
    UNION ALL SELECT entry_date, 'posting' FROM cash_book
    UNION ALL SELECT entry_date, 'open line' FROM cash_statement ANTI JOIN cash_book USING (reference, entry_date)
    UNION ALL SELECT entry_date, 'open posting' FROM cash_book ANTI JOIN cash_statement USING (reference, entry_date)
    UNION ALL
    SELECT entry_date, if(s.amount <> k.amount OR s.description <> k.description, 'discrepant pair', 'agreeing pair')
    FROM cash_statement s JOIN cash_book k USING (reference, entry_date)
)
SELECT entry_date,
    count(*) FILTER (kind = 'line') AS total_records_source1,
    count(*) FILTER (kind = 'posting') AS total_records_source2,
    count(*) FILTER (kind IN ('agreeing pair', 'discrepant pair')) AS matched_records,
    count(*) FILTER (kind = 'open posting') AS missing_in_source1,
    count(*) FILTER (kind = 'open line') AS missing_in_source2,
    count(*) FILTER (kind = 'discrepant pair') AS discrepancies,
    coalesce(matched_records / nullif(total_records_source1 + missing_in_source1, 0), 0) AS match_rate
FROM facts
GROUP BY entry_date
