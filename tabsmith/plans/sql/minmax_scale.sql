-- Every activity measure rescaled by the range of its finite values.
WITH numbered AS (
    SELECT row_number() OVER () AS id, prty_id, month_start,
           COLUMNS(* EXCLUDE (prty_id, month_start))::DOUBLE
    FROM party_activity
), stacked AS (
    SELECT id, prty_id, month_start, name, if(isfinite(value), value, NULL) AS x
    FROM numbered
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id, prty_id, month_start))))
), ranged AS (
    SELECT *, min(x) OVER (PARTITION BY name) AS lo, max(x) OVER (PARTITION BY name) AS hi
    FROM stacked
)
SELECT prty_id, month_start,
       list(if(lo < hi, (x - lo) / (hi - lo), 0 * x + 0.5) ORDER BY cid) AS scaled
FROM ranged JOIN pragma_table_info('party_activity') USING (name)
GROUP BY id, prty_id, month_start
