-- Dummies for every level but the rarest.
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
), sized AS (
    SELECT *, (SELECT coalesce(max(i), 0) FROM channels) AS channel_size,
              (SELECT coalesce(max(i), 0) FROM cards) AS card_size,
              (SELECT coalesce(max(i), 0) FROM codes) AS category_size
    FROM payments
)
SELECT payment_id,
       [if(slot = channels.i, 1, 0)::DOUBLE FOR slot IN range(channel_size)] AS one_hot_channel,
       [if(slot = cards.i, 1, 0)::DOUBLE FOR slot IN range(card_size)] AS one_hot_card_type,
       category_size, nullif(codes.i, category_size) AS category_slot
FROM sized
LEFT JOIN channels USING (channel)
LEFT JOIN cards USING (card_type)
LEFT JOIN codes USING (category_code)
