-- Each category's place by descending frequency; null comes one past the last.
WITH channels AS (
    SELECT channel, (row_number() OVER (ORDER BY count(*) DESC, channel) - 1)::INTEGER AS i
    FROM payments WHERE channel IS NOT NULL GROUP BY channel
), cards AS (
    SELECT card_type, (row_number() OVER (ORDER BY count(*) DESC, card_type) - 1)::INTEGER AS i
    FROM payments WHERE card_type IS NOT NULL GROUP BY card_type
), codes AS (
    SELECT category_code,
           (row_number() OVER (ORDER BY count(*) DESC, category_code) - 1)::INTEGER AS i
    FROM payments WHERE category_code IS NOT NULL GROUP BY category_code
)
SELECT payment_id,
       coalesce(channels.i, (SELECT count(*) FROM channels))::INTEGER AS indexed_channel,
       coalesce(cards.i, (SELECT count(*) FROM cards))::INTEGER AS indexed_card_type,
       coalesce(codes.i, (SELECT count(*) FROM codes))::INTEGER AS indexed_category_code
FROM payments
LEFT JOIN channels USING (channel)
LEFT JOIN cards USING (card_type)
LEFT JOIN codes USING (category_code)
