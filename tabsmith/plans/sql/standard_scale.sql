-- Each measure minus the mean of its finite values, over their sample standard deviation.
WITH measures AS (
    SELECT payment_id, amount AS scaled_amount, balance AS scaled_balance,
           distance_km AS scaled_distance_km, session_seconds::DOUBLE AS scaled_session_seconds
    FROM payments
), finite AS (
    SELECT payment_id, if(isfinite(COLUMNS('^scaled')), COLUMNS('^scaled'), NULL) FROM measures
)
SELECT payment_id,
       if(min(COLUMNS('^scaled')) OVER () < max(COLUMNS('^scaled')) OVER (),
          (COLUMNS('^scaled') - avg(COLUMNS('^scaled')) OVER ())
              / stddev_samp(COLUMNS('^scaled')) OVER (),
          0 * abs(COLUMNS('^scaled')))
FROM finite
