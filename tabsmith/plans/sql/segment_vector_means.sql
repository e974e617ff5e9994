-- The slot-by-slot mean of each segment's finite affinities.
WITH fields AS (
    SELECT prty_id, affinity.kind, affinity.dim, affinity.indices, affinity.weights
    FROM party_vectors
), vectors AS (
    SELECT prty_id, CASE
        WHEN list_count(weights) < len(weights) THEN NULL
        WHEN kind = 1 THEN weights
        WHEN kind = 0 AND list_count(indices) = len(weights) AND len(indices) = len(weights)
            THEN [coalesce(weights[list_position(indices, slot)], 0) FOR slot IN range(dim)]
    END AS slots
    FROM fields
), entries AS (
    SELECT prty_id, unnest(range(len(slots)))::INTEGER AS slot, unnest(slots) AS weight
    FROM vectors WHERE list_bool_and([isfinite(weight) FOR weight IN slots])
)
SELECT segment, slot, count(*) AS n_vectors, count(*) FILTER (weight <> 0) AS n_nonzero,
       avg(weight) AS mean
FROM entries LEFT JOIN parties USING (prty_id)
GROUP BY ALL
