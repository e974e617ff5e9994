"""Range partitioning to process rows in ascending ``doc_id`` order across multiple tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get

from tabsmith.functions import sql
from tabsmith.functions.draws import uniform
from tabsmith.operators.skew import get_parallelism

# Range lower bounds are embedded in the query plan; this limit keeps it under a megabyte.
MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 64


@dataclass(frozen=True)
class IdRanges:
    """Id ranges with roughly equal row counts, each defined by its inclusive lower bound.

    Unlike ``repartitionByRange``, fixed ranges neither compute their input twice nor change when a
    stage is retried.
    """

    firsts: Sequence[int]

    @classmethod
    def fit(cls, docs: DataFrame, n_ranges: int | None = None) -> "IdRanges":
        """Compute up to ``n_ranges`` ranges, by default a few per task, from the id column only.

        Boundaries come from a hash-based sample of the ids and only affect load balancing.
        """
        n_ranges = min(n_ranges or 4 * get_parallelism(docs.sparkSession), MAX_RANGES)
        ids = docs.select(col("doc_id").cast("bigint")).filter("doc_id IS NOT NULL")
        [(n_rows, min_id)] = ids.agg(count("*"), F.min("doc_id")).collect()
        if not n_rows:
            return cls([])
        is_sampled = (
            uniform(0, "ranges", "doc_id") < _SAMPLES_PER_RANGE * n_ranges / n_rows
        )
        sample = np.unique(
            [min_id, *ids.filter(is_sampled).distinct().toArrow()["doc_id"].to_pylist()]
        )
        return cls(
            np.unique(sample[np.arange(n_ranges) * len(sample) // n_ranges]).tolist()
        )

    def of(self, doc_id: Column) -> Column:
        """Return the index of the range containing ``doc_id``, or -1 if it is below the first."""
        return sql.search_sorted(self._array, len(self.firsts), doc_id) - 1

    def first_of(self, range_index: Column) -> Column:
        """Return the smallest id in the given range."""
        return get(self._array, range_index)

    @property
    def _array(self) -> Column:
        return sql.array_literal(self.firsts, "array<bigint>")
