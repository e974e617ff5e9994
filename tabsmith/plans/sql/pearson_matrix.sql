-- The Pearson correlation of every pair of payment measures, over the complete rows.
WITH measures AS (
    SELECT amount, fee, balance, distance_km, device_trust,
           session_seconds::DOUBLE AS session_seconds
    FROM payments
), stacked AS (
    UNPIVOT (SELECT row_number() OVER () AS id, * FROM measures WHERE isfinite(COLUMNS(*)))
    ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE value
), compared AS MATERIALIZED (
    SELECT id, feature, value AS x FROM stacked
), found AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.x, b.x) AS corr
    FROM compared a JOIN compared b USING (id)
    GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
), features AS (
    SELECT ['amount', 'fee', 'balance', 'distance_km', 'device_trust', 'session_seconds'] AS listed
), pairs AS (
    SELECT feature_a, unnest(listed) AS feature_b
    FROM (SELECT listed, unnest(listed) AS feature_a FROM features)
)
SELECT feature_a, feature_b, if(feature_a = feature_b, 1, corr) AS corr
FROM pairs LEFT JOIN found USING (feature_a, feature_b)
