-- The non-zero slots of each complete payment's range-scaled, dummy-coded vector.
WITH complete AS (
    SELECT *, amount AS x_amount, balance AS x_balance, device_trust AS x_trust
    FROM payments
    WHERE isfinite(amount) AND isfinite(balance) AND isfinite(device_trust)
      AND COLUMNS(['is_abroad', 'is_recurring', 'channel', 'category_code']) IS NOT NULL
), channels AS (
    SELECT channel, (row_number() OVER (ORDER BY count(*) DESC, channel) - 1)::INTEGER AS i
    FROM complete WHERE channel IS NOT NULL GROUP BY channel
), codes AS (
    SELECT category_code,
           (row_number() OVER (ORDER BY count(*) DESC, category_code) - 1)::INTEGER AS i
    FROM complete WHERE category_code IS NOT NULL GROUP BY category_code
), scaled AS (
    SELECT payment_id, is_abroad, is_recurring, channel, category_code,
           coalesce((COLUMNS('^x_') - min(COLUMNS('^x_')) OVER ())
               / nullif(max(COLUMNS('^x_')) OVER () - min(COLUMNS('^x_')) OVER (), 0), 0.5),
           (SELECT max(i) FROM channels) AS channel_size, (SELECT max(i) FROM codes) AS code_size
    FROM complete
), entries AS (
    SELECT payment_id, 5 + channel_size + code_size AS n_slots,
           [0, 1, 2, 3, 4, 5 + channels.i, 5 + channel_size + codes.i] AS places,
           [x_amount, x_balance, x_trust, is_abroad, is_recurring,
            (channels.i < channel_size)::DOUBLE, (codes.i < code_size)::DOUBLE] AS numbers
    FROM scaled JOIN channels USING (channel) JOIN codes USING (category_code)
)
SELECT payment_id, n_slots,
       list_where(places, [x <> 0 FOR x IN numbers]) AS slots,
       [x FOR x IN numbers IF x <> 0] AS weights
FROM entries
