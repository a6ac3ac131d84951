WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), gaps AS (
    SELECT unnest(['exact', 'abs', 'opposite']) AS gap_mode,
        unnest([abs(amount - net_amount), abs(abs(amount) - abs(net_amount)), abs(amount + net_amount)]) AS gap
    FROM bank_statement JOIN ledger USING (reference_number)
), trials AS (
    SELECT comparison_mode, unnest([0, 0.01, 0.10, 1, 5, 10])::DECIMAL(18, 2) AS allowed_gap
    FROM (SELECT unnest(['exact', 'abs', 'opposite']) AS comparison_mode)
)
SELECT comparison_mode, allowed_gap, count(gap) AS compared_pairs, count(*) FILTER (gap > allowed_gap) AS discrepancies
FROM trials LEFT JOIN gaps ON gap_mode = comparison_mode
GROUP BY ALL
