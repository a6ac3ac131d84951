WITH open_lines AS (
    SELECT * FROM bank_statement ANTI JOIN general_ledger USING (reference_number)
), open_postings AS (
    SELECT * FROM general_ledger ANTI JOIN bank_statement USING (reference_number)
), lines AS (
    SELECT upper(regexp_replace(reference_number, '[^A-Za-z0-9]', '', 'g')) AS clean_key, count(*) AS bank_rows,
        list_sort(list(DISTINCT reference_number)) AS bank_spellings
    FROM open_lines GROUP BY ALL
), postings AS (
    SELECT upper(regexp_replace(reference_number, '[^A-Za-z0-9]', '', 'g')) AS clean_key, count(*) AS ledger_rows,
        list_sort(list(DISTINCT reference_number)) AS ledger_spellings
    FROM open_postings GROUP BY ALL
)
SELECT clean_key, bank_rows, ledger_rows, bank_spellings, ledger_spellings
FROM lines JOIN postings USING (clean_key)
WHERE clean_key <> ''
