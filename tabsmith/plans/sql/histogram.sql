-- Ten equal-width bins of the finite balances, with unit area.
WITH finite AS (
    SELECT balance AS x, min(balance) OVER () AS smallest, max(balance) OVER () AS largest
    FROM payments WHERE isfinite(balance)
), spans AS (
    SELECT x, count(*) OVER () AS total,
           smallest - if(smallest = largest, 0.5, 0) AS lo,
           largest + if(smallest = largest, 0.5, 0) AS hi
    FROM finite
), counts AS (
    SELECT least(9, floor(10 * (x - lo) / (hi - lo))) AS bin, count(*) AS n FROM spans GROUP BY 1
), bins AS (
    SELECT lo, total, (hi - lo) / 10 AS width, unnest(range(10)) AS bin
    FROM (SELECT DISTINCT lo, hi, total FROM spans)
)
SELECT bin::INTEGER AS bin, lo + bin * width AS lower, lo + (bin + 1) * width AS upper,
       coalesce(n, 0) AS n, coalesce(n, 0) / (total * width) AS density
FROM bins LEFT JOIN counts USING (bin)
