-- Missing values per booking day and column, over all payments that have arrived.
WITH counted AS (
    SELECT booked_at::DATE AS booked_day, count(*) AS n_rows, count(nullif(
        COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'),
        false
    ))
    FROM payments GROUP BY booked_day
), per_column AS (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (booked_day, n_rows)) INTO NAME column_name VALUE n_missing
)
SELECT booked_day, column_name, n_rows, n_missing, n_missing / n_rows AS missing_fraction
FROM per_column
