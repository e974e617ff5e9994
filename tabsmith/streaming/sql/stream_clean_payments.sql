-- Every payment clamped and filled with exact cut points and channel means of the history.
WITH history AS (
    UNPIVOT (SELECT channel, amount, balance FROM payments WHERE datestamp < DATE '2024-08-01')
    ON amount, balance INTO NAME measure VALUE x
), cuts AS (
    SELECT measure, list(x ORDER BY x)[(count(*) + 199) // 200] AS low,
           list(x ORDER BY x)[(199 * count(*) + 199) // 200] AS high
    FROM history WHERE isfinite(x) GROUP BY measure
), fills AS (
    SELECT measure, channel, avg(least(greatest(x, low), high)) AS fill
    FROM history JOIN cuts USING (measure) WHERE isfinite(x) GROUP BY ALL
), arrived AS (
    FROM (SELECT row_number() OVER () AS id, payment_id, channel, amount, balance FROM payments)
    UNPIVOT INCLUDE NULLS (x FOR measure IN (amount, balance))
), cleaned AS (
    SELECT id, payment_id, arrived.channel, arrived.measure,
           CASE WHEN x IS NULL OR isnan(x) THEN fill
                WHEN x < low THEN low WHEN x > high THEN high ELSE x END AS x
    FROM arrived
    LEFT JOIN cuts USING (measure)
    LEFT JOIN fills
        ON fills.measure = arrived.measure AND fills.channel IS NOT DISTINCT FROM arrived.channel
)
SELECT payment_id, channel,
       max(x) FILTER (measure = 'amount') AS amount, max(x) FILTER (measure = 'balance') AS balance
FROM cleaned GROUP BY id, payment_id, channel
