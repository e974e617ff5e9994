-- Each model's ROC area, from the rank sum of its positive rows.
WITH scored AS (
    SELECT *, probability[2] AS score FROM offer_scores
    WHERE label IN (0, 1) AND isfinite(probability[2])
), ranked AS (
    SELECT model_identifier, label,
           rank() OVER (PARTITION BY model_identifier ORDER BY score)
               + (count(*) OVER (PARTITION BY model_identifier, score) - 1) / 2 AS place
    FROM scored
)
SELECT model_identifier, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
       (sum(place * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS roc_auc
FROM ranked GROUP BY model_identifier
