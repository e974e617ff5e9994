-- Each model's outcomes and rates per customer segment, at threshold 0.3.
WITH scored AS (
    SELECT *, probability[2] AS score FROM offer_scores
    WHERE label IN (0, 1) AND isfinite(probability[2])
), counts AS (
    SELECT model_identifier, segment,
           count(*) FILTER (label = 1 AND score >= 0.3::DOUBLE) AS tp,
           count(*) FILTER (label = 0 AND score >= 0.3::DOUBLE) AS fp,
           count(*) FILTER (label = 1 AND score < 0.3::DOUBLE) AS fn,
           count(*) FILTER (label = 0 AND score < 0.3::DOUBLE) AS tn
    FROM scored LEFT JOIN (SELECT prty_id, segment FROM parties) USING (prty_id)
    GROUP BY ALL
)
SELECT *,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(tp / nullif(tp + (fp + fn) / 2, 0), 0) AS f1,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
FROM counts
