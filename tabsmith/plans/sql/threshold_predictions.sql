-- Each logged offer decided again at probability 0.7.
SELECT score_id, prediction, if(isfinite(probability[2]), probability[2], NULL) AS score,
       (score >= 0.7::DOUBLE)::INTEGER AS predicted
FROM offer_scores
