-- Exact quartiles of each payer's finite amounts, and the counts beyond the Tukey fences.
WITH sorted AS (
    SELECT prty_id, count(*) AS n, list(amount ORDER BY amount) AS amounts
    FROM payments
    WHERE prty_id IS NOT NULL AND isfinite(amount)
    GROUP BY prty_id
), quartiles AS (
    SELECT prty_id, n, amounts[(n + 3) // 4] AS q1, amounts[(n + 1) // 2] AS median,
           amounts[(3 * n + 3) // 4] AS q3
    FROM sorted
)
SELECT prty_id, n, q1, median, q3,
       count(*) FILTER (amount < q1 - 1.5 * (q3 - q1)) AS n_low,
       count(*) FILTER (amount > q3 + 1.5 * (q3 - q1)) AS n_high
FROM payments JOIN quartiles USING (prty_id)
WHERE isfinite(amount)
GROUP BY ALL
