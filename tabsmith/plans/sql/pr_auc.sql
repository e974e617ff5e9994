-- The trapezoid area under each model's precision-recall curve.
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
), trapezoids AS (
    SELECT model_identifier, n_pos, n_neg, tp - lag(tp, 1, 0) OVER curve AS gained,
           (tp / (tp + fp) + coalesce(lag(tp / (tp + fp)) OVER curve, tp / (tp + fp))) / 2 AS height
    FROM points
    WINDOW curve AS (PARTITION BY model_identifier ORDER BY point)
)
SELECT model_identifier, n_pos, n_neg,
       if(n_pos > 0 AND n_neg > 0, sum(gained * height) / n_pos, NULL) AS pr_auc
FROM trapezoids GROUP BY model_identifier, n_pos, n_neg
