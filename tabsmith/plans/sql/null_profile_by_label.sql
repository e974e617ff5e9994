-- Missing values per label and column of payments.
WITH counted AS (
    SELECT label AS class, count(*) AS n_rows, count(nullif(
        COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'),
        false
    ))
    FROM payments GROUP BY class
), per_column AS (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (class, n_rows)) INTO NAME column_name VALUE n_missing
)
SELECT class AS label, column_name, n_rows, n_missing, n_missing / n_rows AS missing_fraction
FROM per_column WHERE column_name <> 'label'
