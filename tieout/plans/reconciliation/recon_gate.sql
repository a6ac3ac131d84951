WITH counts AS (
    SELECT
        (SELECT count(*) FROM cash_statement JOIN cash_book USING (reference)) AS pairs,
        (SELECT count(*) FROM cash_statement)
            + (SELECT count(*) FROM cash_book ANTI JOIN cash_statement USING (reference)) AS expected
)
SELECT coalesce(pairs / nullif(expected, 0), 0) AS match_rate, match_rate >= 0.9 AS gate_passed FROM counts
