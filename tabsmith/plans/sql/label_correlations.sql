-- Each activity measure's Pearson correlation with its party's label, strongest first.
WITH stacked AS (
    UNPIVOT (SELECT prty_id, COLUMNS(* EXCLUDE (prty_id, month_start))::DOUBLE FROM party_activity)
    ON COLUMNS(* EXCLUDE (prty_id)) INTO NAME feature VALUE x
), labelled AS (
    SELECT feature, x, label FROM stacked JOIN parties USING (prty_id)
    WHERE label IN (0, 1) AND isfinite(x)
), features AS (
    SELECT name AS feature FROM pragma_table_info('party_activity') WHERE cid >= 2
), found AS (
    SELECT feature, count(x) AS n,
           if(min(x) < max(x) AND min(label) < max(label), corr(x, label), NULL) AS corr
    FROM features LEFT JOIN labelled USING (feature)
    GROUP BY feature
)
SELECT *,
       (row_number() OVER (ORDER BY round(abs(corr), 9) DESC NULLS LAST, feature))::INTEGER AS rank
FROM found
