-- Each purpose class's F1.
WITH judged AS (
    FROM purpose_reviews WHERE label IS NOT NULL AND prediction IS NOT NULL
), classes AS (
    SELECT label AS class FROM judged UNION SELECT prediction FROM judged UNION SELECT 99
), counts AS (
    SELECT class,
           count(*) FILTER (label = prediction) AS tp,
           count(*) FILTER (label <> class) AS fp,
           count(*) FILTER (prediction <> class) AS fn
    FROM classes LEFT JOIN judged ON class IN (label, prediction)
    GROUP BY class
)
SELECT class AS label, tp, fp, fn, coalesce(tp / nullif(tp + (fp + fn) / 2, 0), 0) AS f1
FROM counts
