SELECT name AS column_name, total_rows - value AS null_count,
    coalesce(100 * null_count / nullif(total_rows, 0), 0) AS null_percentage
FROM (
    UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM manual_entries) ON COLUMNS(* EXCLUDE (total_rows))
)
