-- Null and NaN replaced with the mean of the channel's finite values.
SELECT payment_id, channel,
       if(NOT isnan(amount), amount, avg(amount) FILTER (isfinite(amount)) OVER peers) AS amount,
       if(NOT isnan(distance_km), distance_km,
          avg(distance_km) FILTER (isfinite(distance_km)) OVER peers) AS distance_km,
       coalesce(session_seconds, avg(session_seconds) OVER peers) AS session_seconds
FROM payments
WINDOW peers AS (PARTITION BY channel)
