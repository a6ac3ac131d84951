WITH counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (received_at))) FROM bank_statement) ON COLUMNS(*)
)
SELECT 'not_null_' || name AS rule_name, value AS violations, value = 0 AS passed FROM counts
