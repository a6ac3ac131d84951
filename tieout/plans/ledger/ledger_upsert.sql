WITH winners AS (
    SELECT * FROM (SELECT DISTINCT * FROM manual_entries)
    QUALIFY gl_transaction_id IS NULL OR entry_no = max(entry_no) OVER (PARTITION BY gl_transaction_id)
)
SELECT * FROM general_ledger ANTI JOIN winners USING (gl_transaction_id)
UNION ALL BY NAME
SELECT * FROM winners
