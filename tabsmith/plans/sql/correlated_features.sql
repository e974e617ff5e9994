-- The pairs of activity measures whose Spearman correlation is at least 0.75 in size.
WITH measures AS (
    SELECT COLUMNS(* EXCLUDE (prty_id, month_start, survey_score))::DOUBLE FROM party_activity
), stacked AS (
    UNPIVOT (SELECT row_number() OVER () AS id, * FROM measures WHERE isfinite(COLUMNS(*)))
    ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE value
), ranked AS MATERIALIZED (
    SELECT id, feature,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS x
    FROM stacked
), pairs AS (
    SELECT a.feature, b.feature AS other, corr(a.x, b.x) AS corr
    FROM ranked a JOIN ranked b ON a.id = b.id AND a.feature <> b.feature
    GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT feature, other, corr,
       (row_number() OVER (PARTITION BY feature ORDER BY round(abs(corr), 9) DESC, other))::INTEGER
           AS rank
FROM pairs WHERE abs(corr) >= 0.75
