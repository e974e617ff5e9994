-- Null and NaN replaced with the mean of the payer's finite values.
WITH beside_means AS (
    SELECT payment_id, prty_id, amount, balance,
           coalesce(isnan(amount), true) AS no_amount, coalesce(isnan(balance), true) AS no_balance,
           avg(amount) FILTER (isfinite(amount)) OVER payer AS mean_amount,
           avg(balance) FILTER (isfinite(balance)) OVER payer AS mean_balance
    FROM payments
    WINDOW payer AS (PARTITION BY prty_id)
)
SELECT payment_id, prty_id,
       if(no_amount, mean_amount, amount) AS amount,
       if(no_balance, mean_balance, balance) AS balance,
       (no_amount AND mean_amount IS NOT NULL)::INTEGER
           + (no_balance AND mean_balance IS NOT NULL)::INTEGER AS n_filled
FROM beside_means
