-- The score that gives each model its highest F1 as a threshold.
WITH scored AS (
    SELECT *, probability[2] AS score FROM offer_scores
    WHERE label IN (0, 1) AND isfinite(probability[2])
), points AS (
    SELECT model_identifier, score, row_number() OVER descending AS point,
           (sum(sum(label)) OVER descending)::BIGINT AS tp,
           (sum(sum(1 - label)) OVER descending)::BIGINT AS fp,
           (sum(sum(label)) OVER model)::BIGINT AS n_pos,
           (sum(sum(1 - label)) OVER model)::BIGINT AS n_neg
    FROM scored GROUP BY model_identifier, score
    WINDOW model AS (PARTITION BY model_identifier),
           descending AS (PARTITION BY model_identifier ORDER BY score DESC)
)
SELECT model_identifier, score AS threshold, tp, fp, n_pos - tp AS fn,
       2 * tp / (tp + fp + n_pos) AS f1
FROM points
QUALIFY row_number() OVER (PARTITION BY model_identifier ORDER BY f1 DESC, score DESC) = 1
