WITH lines AS (
    SELECT reference_number, count(*) AS bank_rows FROM bank_statement GROUP BY ALL
), postings AS (
    SELECT reference_number, count(*) AS ledger_rows FROM general_ledger GROUP BY ALL
)
SELECT *, bank_rows * ledger_rows AS pairs, pairs - least(bank_rows, ledger_rows) AS surplus_pairs,
    CASE WHEN bank_rows = 1 THEN 'one_to_many' WHEN ledger_rows = 1 THEN 'many_to_one' ELSE 'many_to_many' END AS shape
FROM lines JOIN postings USING (reference_number)
WHERE pairs > 1
