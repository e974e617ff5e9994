-- Amount statistics per payment day and channel, over all payments that have arrived.
SELECT datestamp, channel, count(*) AS n_rows, count(x) AS n, avg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM (SELECT *, if(isfinite(amount), amount, NULL) AS x FROM payments)
GROUP BY ALL
