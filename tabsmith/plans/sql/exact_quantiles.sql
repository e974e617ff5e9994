-- The value at position ceil(n * per_mille / 1000) of each column's sorted finite values.
WITH stacked AS (
    UNPIVOT (SELECT amount, balance, distance_km FROM payments)
    ON COLUMNS(*) INTO NAME column_name VALUE x
), sorted AS (
    SELECT column_name, count(x) AS n, list(x ORDER BY x) AS xs
    FROM unnest(['amount', 'balance', 'distance_km']) AS wanted(column_name)
    LEFT JOIN (FROM stacked WHERE isfinite(x)) USING (column_name)
    GROUP BY column_name
)
SELECT column_name, per_mille, n, xs[(n * per_mille + 999) // 1000] AS quantile_value
FROM (SELECT *, unnest([5, 250, 500, 750, 995]) AS per_mille FROM sorted)
