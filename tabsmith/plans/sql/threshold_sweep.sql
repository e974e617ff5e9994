-- Each model's outcomes and rates at every whole-percent threshold.
WITH scored AS (
    SELECT *, probability[2] AS score FROM offer_scores
    WHERE label IN (0, 1) AND isfinite(probability[2])
), counts AS (
    SELECT model_identifier, threshold_pct,
           count(*) FILTER (label = 1 AND score >= threshold_pct / 100) AS tp,
           count(*) FILTER (label = 0 AND score >= threshold_pct / 100) AS fp,
           count(*) FILTER (label = 1 AND score < threshold_pct / 100) AS fn,
           count(*) FILTER (label = 0 AND score < threshold_pct / 100) AS tn
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM scored)
    GROUP BY ALL
)
SELECT *,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(tp / nullif(tp + (fp + fn) / 2, 0), 0) AS f1,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
FROM counts
