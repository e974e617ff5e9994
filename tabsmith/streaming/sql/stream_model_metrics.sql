-- Each model's outcomes and rates per day, over all of the log that has arrived.
WITH counts AS (
    SELECT model_identifier, scored_at::DATE AS scored_day,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           count(*) - tp - fp - fn - tn AS n_unjudged
    FROM offer_scores GROUP BY model_identifier, scored_day
)
SELECT *,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(tp / nullif(tp + (fp + fn) / 2, 0), 0) AS f1,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
FROM counts
