-- Every slot of each party's sparse or dense affinities.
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
)
SELECT prty_id, slots::FLOAT[] AS dense FROM vectors
