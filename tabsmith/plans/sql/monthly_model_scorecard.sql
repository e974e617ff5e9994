-- Each model's rates and curve areas per month.
WITH scored AS (
    SELECT *, probability[2] AS score FROM offer_scores
    WHERE label IN (0, 1) AND isfinite(probability[2])
), steps AS (
    SELECT model_identifier, date_trunc('month', scored_at)::DATE AS month_start, score,
           sum(label) AS pos, sum(1 - label) AS neg, sum(prediction) AS predicted,
           sum(label * prediction) AS found, count(*) FILTER (label = prediction) AS correct
    FROM scored WHERE prediction IN (0, 1) GROUP BY ALL
), points AS (
    SELECT *, sum(pos) OVER curve AS tp, sum(pos) OVER curve / sum(pos + neg) OVER curve AS height
    FROM steps
    WINDOW curve AS (PARTITION BY model_identifier, month_start ORDER BY score DESC)
), trapezoids AS (
    SELECT *, lag(tp, 1, 0) OVER curve AS tp_before,
              coalesce(lag(height) OVER curve, height) AS height_before
    FROM points
    WINDOW curve AS (PARTITION BY model_identifier, month_start ORDER BY score DESC)
)
SELECT model_identifier, month_start, sum(pos + neg)::BIGINT AS n,
       sum(correct) / sum(pos + neg) AS accuracy,
       coalesce(sum(found) / nullif(sum(predicted), 0), 0) AS precision,
       coalesce(sum(found) / nullif(sum(pos), 0), 0) AS recall,
       sum(neg * (tp + tp_before) / 2) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
       if(sum(pos) * sum(neg) > 0, sum(pos * (height + height_before) / 2) / sum(pos), NULL)
           AS pr_auc
FROM trapezoids GROUP BY model_identifier, month_start
