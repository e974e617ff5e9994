-- Missing values per column of payments, worst first.
WITH counted AS (
    SELECT count(nullif(
        COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'),
        false
    ))
    FROM payments
), per_column AS (
    UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE n_missing
)
SELECT column_name,
       (SELECT count(*) FROM payments) AS n_rows,
       n_missing,
       n_missing / nullif((SELECT count(*) FROM payments), 0) AS missing_fraction,
       (row_number() OVER (ORDER BY n_missing DESC, cid))::INTEGER AS rank
FROM per_column JOIN pragma_table_info('payments') ON name = column_name
