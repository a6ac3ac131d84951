WITH RECURSIVE twins AS (
    SELECT DISTINCT b.reference_number AS one, g.reference_number AS other
    FROM bank_statement b JOIN general_ledger g ON substr(transaction_id, 4) = substr(gl_transaction_id, 3)
    WHERE transaction_id LIKE 'TXN_%' AND gl_transaction_id LIKE 'GL_%' AND one <> other AND one <> '' AND other <> ''
), links AS (
    SELECT one, other FROM twins UNION SELECT other, one FROM twins
), reached AS (
    SELECT one AS reference_number, one AS met FROM links
    UNION
    SELECT reference_number, other FROM reached JOIN links ON met = one
)
SELECT reference_number, min(met) AS case_id, count(*) AS case_size FROM reached GROUP BY ALL
