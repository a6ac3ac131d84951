WITH open_lines AS (
    SELECT * FROM bank_statement ANTI JOIN general_ledger USING (reference_number)
), open_postings AS (
    SELECT * FROM general_ledger ANTI JOIN bank_statement USING (reference_number)
), lines AS (
    SELECT reference_number AS a, count(*) AS bank_rows FROM open_lines GROUP BY ALL
), postings AS (
    SELECT reference_number AS b, count(*) AS ledger_rows FROM open_postings GROUP BY ALL
), nearby AS (
    -- DuckDB's edit distance counts bytes, and a character has up to four.
    SELECT *, range(1, greatest(length(a), length(b)) + 1) AS places FROM lines JOIN postings ON levenshtein(a, b) <= 4
)
SELECT DISTINCT a AS bank_reference, b AS ledger_reference,
    CASE sign(length(b) - length(a)) WHEN 1 THEN 'insert' WHEN -1 THEN 'delete' ELSE 'replace' END AS edit_kind,
    bank_rows, ledger_rows
FROM (
    SELECT *, left(a, i - 1) || substr(a, i + 1) AS a_cut, left(b, i - 1) || substr(b, i + 1) AS b_cut
    FROM (SELECT *, unnest(places) AS i FROM nearby)
)
WHERE a_cut = b OR a = b_cut OR a_cut = b_cut
