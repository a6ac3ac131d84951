WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), lines AS (
    SELECT reference_number, COLUMNS(* EXCLUDE (reference_number)) AS 'bank_\0' FROM bank_statement
), postings AS (
    SELECT reference_number, COLUMNS(* EXCLUDE (reference_number)) AS 'gl_\0' FROM ledger
)
SELECT 'matched' AS status, * FROM lines JOIN postings USING (reference_number)
UNION ALL BY NAME
SELECT 'missing_in_source1' AS status, * FROM postings ANTI JOIN lines USING (reference_number)
UNION ALL BY NAME
SELECT 'missing_in_source2' AS status, * FROM lines ANTI JOIN postings USING (reference_number)
