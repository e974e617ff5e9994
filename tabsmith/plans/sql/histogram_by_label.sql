-- Histograms of three predictors per label, on bins that both labels share.
WITH stacked AS (
    UNPIVOT (
        SELECT label, balance, device_trust, session_seconds::DOUBLE AS session_seconds
        FROM payments WHERE label IN (0, 1)
    ) ON COLUMNS(* EXCLUDE (label)) INTO NAME column_name VALUE x
), finite AS (
    SELECT *, min(x) OVER whole AS smallest, max(x) OVER whole AS largest
    FROM stacked WHERE isfinite(x)
    WINDOW whole AS (PARTITION BY column_name)
), spans AS (
    SELECT column_name, label, x, count(*) OVER (PARTITION BY column_name, label) AS total,
           smallest - if(smallest = largest, 0.5, 0) AS lo,
           largest + if(smallest = largest, 0.5, 0) AS hi
    FROM finite
), counts AS (
    SELECT column_name, label, least(9, floor(10 * (x - lo) / (hi - lo))) AS bin, count(*) AS n
    FROM spans GROUP BY ALL
), bins AS (
    SELECT *, (hi - lo) / 10 AS width, unnest(range(10)) AS bin
    FROM (SELECT DISTINCT column_name, label, lo, hi, total FROM spans)
)
SELECT column_name, label, bin::INTEGER AS bin, lo + bin * width AS lower,
       coalesce(n, 0) AS n, coalesce(n, 0) / (total * width) AS density
FROM bins LEFT JOIN counts USING (column_name, label, bin)
