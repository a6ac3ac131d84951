WITH lines AS (
    SELECT *, row_number() OVER () AS line_no FROM bank_statement
), winners AS (
    SELECT * FROM (SELECT DISTINCT * FROM manual_entries)
    QUALIFY gl_transaction_id IS NULL OR entry_no = max(entry_no) OVER (PARTITION BY gl_transaction_id)
), corrected AS (
    SELECT * FROM general_ledger ANTI JOIN winners USING (gl_transaction_id)
    UNION ALL BY NAME
    SELECT * FROM winners
), ledgers AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount
    FROM (SELECT *, 'before' AS stage FROM general_ledger UNION ALL BY NAME SELECT *, 'after' AS stage FROM corrected)
), pairs AS (
    SELECT line_no, stage,
        coalesce(abs(abs(b.amount) - abs(g.net_amount)) > 0.01 OR b.currency <> g.currency
            OR b.description <> g.description OR b.transaction_date <> g.posting_date, false) AS discrepant
    FROM lines b JOIN ledgers g USING (reference_number)
), per_line AS (
    SELECT bool_or(discrepant) FILTER (stage = 'before') AS was_off,
        bool_or(discrepant) FILTER (stage = 'after') AS is_off
    FROM lines LEFT JOIN pairs USING (line_no)
    GROUP BY line_no
)
SELECT CASE was_off WHEN true THEN 'discrepant' WHEN false THEN 'agreed' ELSE 'missing' END AS status_before,
    CASE is_off WHEN true THEN 'discrepant' WHEN false THEN 'agreed' ELSE 'missing' END AS status_after,
    count(*) AS bank_rows
FROM per_line
GROUP BY ALL
