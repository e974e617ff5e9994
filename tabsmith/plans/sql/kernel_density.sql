-- The Gaussian kernel density of all finite scores, summed term by term at 200 points.
WITH scores AS (
    SELECT probability[2] AS score FROM offer_scores WHERE isfinite(probability[2])
), fitted AS (
    SELECT stddev_samp(score) * pow(count(*), -0.2) AS h, min(score) AS lo, max(score) AS hi
    FROM scores HAVING min(score) < max(score)
), grid AS (
    SELECT point, h, lo - 3 * h + point * (((hi + 3 * h) - (lo - 3 * h)) / 199) AS x
    FROM (SELECT *, unnest(range(200)) AS point FROM fitted)
)
SELECT point::INTEGER AS point, x,
       (SELECT avg(exp(-pow((x - score) / h, 2) / 2)) FROM scores) / (h * sqrt(2 * pi())) AS density
FROM grid
