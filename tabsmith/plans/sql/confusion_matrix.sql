-- Every ordered pair of purpose classes, with its count and its shares of both sides.
WITH cells AS (
    SELECT label, prediction, count(*) AS n FROM purpose_reviews
    WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL
), classes AS (
    SELECT list_distinct(list(label) || list(prediction)) AS listed FROM cells
), pairs AS (
    SELECT label, unnest(listed) AS prediction
    FROM (SELECT listed, unnest(listed) AS label FROM classes)
), square AS (
    SELECT label, prediction, coalesce(n, 0) AS n
    FROM pairs LEFT JOIN cells USING (label, prediction)
)
SELECT *,
       coalesce(n / nullif(sum(n) OVER (PARTITION BY label), 0), 0) AS share_of_label,
       coalesce(n / nullif(sum(n) OVER (PARTITION BY prediction), 0), 0) AS share_of_prediction
FROM square
