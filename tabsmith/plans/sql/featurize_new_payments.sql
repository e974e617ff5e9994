-- Later payments, standardized and dummy-coded with the statistics of the complete history.
WITH marked AS (
    SELECT *, coalesce(
        isfinite(amount) AND isfinite(balance) AND isfinite(device_trust)
        AND session_seconds IS NOT NULL AND is_abroad IS NOT NULL AND is_recurring IS NOT NULL
        AND channel IS NOT NULL AND card_type IS NOT NULL, false) AS complete,
        [amount, balance, device_trust, session_seconds] AS numbers
    FROM payments
), history AS (
    FROM marked WHERE complete AND datestamp < DATE '2024-08-01'
), channels AS (
    SELECT channel, (row_number() OVER (ORDER BY count(*) DESC, channel) - 1)::INTEGER AS i
    FROM history WHERE channel IS NOT NULL GROUP BY channel
), cards AS (
    SELECT card_type, (row_number() OVER (ORDER BY count(*) DESC, card_type) - 1)::INTEGER AS i
    FROM history WHERE card_type IS NOT NULL GROUP BY card_type
), moments AS (
    SELECT k, avg(x) AS mean, if(min(x) < max(x), stddev_samp(x), NULL) AS deviation
    FROM (SELECT unnest([1, 2, 3, 4]) AS k, unnest(numbers) AS x FROM history) GROUP BY k
), later AS (
    SELECT *, (SELECT list(mean ORDER BY k) FROM moments) AS means,
              (SELECT list(deviation ORDER BY k) FROM moments) AS deviations,
              (SELECT coalesce(max(i), 0) FROM channels) AS channel_size,
              (SELECT coalesce(max(i), 0) FROM cards) AS card_size
    FROM marked WHERE datestamp >= DATE '2024-08-01' OR datestamp IS NULL
)
SELECT payment_id,
       CASE WHEN NOT complete THEN 'incomplete'
            WHEN channels.i IS NULL OR cards.i IS NULL THEN 'unseen' ELSE 'ok' END AS status,
       CASE WHEN complete THEN
           [coalesce((numbers[k] - means[k]) / deviations[k], 0) FOR k IN [1, 2, 3, 4]]
           || [is_abroad, is_recurring]::DOUBLE[]
           || [if(slot = channels.i, 1, 0)::DOUBLE FOR slot IN range(channel_size)]
           || [if(slot = cards.i, 1, 0)::DOUBLE FOR slot IN range(card_size)]
       END AS features
FROM later LEFT JOIN channels USING (channel) LEFT JOIN cards USING (card_type)
