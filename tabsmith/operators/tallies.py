"""Mergeable moments and level counts for each subset of a table, computed in one aggregation."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from tabsmith.functions import sql
from tabsmith.operators.categories import MAX_COLLECTED_LEVELS, Levels
from tabsmith.operators.statistics import ColumnStats


@dataclass(frozen=True)
class Tallies:
    """Partial aggregates for each subset (``part``) of a table.

    For each subset, ``rows`` holds one row per numerical column, one per categorical level and one
    for the row count.
    """

    numerical: Sequence[str]
    categorical: Sequence[str]
    rows: Sequence[Row]

    @classmethod
    def collect(
        cls,
        df: DataFrame,
        numerical: Sequence[str],
        categorical: Sequence[str],
        subset_expr: str,
    ) -> "Tallies | None":
        """Aggregate by the SQL expression ``subset_expr``. Expects rows without missing values.

        Returns None if there are too many levels to collect to the driver.
        """
        struct_exprs = [
            *(
                f"struct('' AS level, {sql.as_double(column)} AS x)"
                for column in numerical
            ),
            *(
                f"struct(string({column}) AS level, 0D AS x)"
                for column in sql.names(categorical)
            ),
            "struct('' AS level, 0D AS x)",
        ]
        rows = (
            df.selectExpr(
                f"{subset_expr} AS part",
                f"posexplode({sql.array(struct_exprs)}) AS (position, cell)",
            )
            .select("part", "position", "cell.*")
            .groupBy("part", "position", "level")
            .agg(
                *sql.aliased_columns(
                    n="count(*)",
                    mean="avg(x)",
                    variance="var_pop(x)",
                    low="min(x)",
                    high="max(x)",
                )
            )
            .head(MAX_COLLECTED_LEVELS + 1)
        )
        return (
            cls(numerical, categorical, rows)
            if len(rows) <= MAX_COLLECTED_LEVELS
            else None
        )

    def without(
        self, excluded_subset: int
    ) -> tuple[int, list[ColumnStats], list[Levels]]:
        """Merge all other subsets and return their row count, numerical statistics and levels."""
        rows_by_position = [
            [] for _ in range(len(self.numerical) + len(self.categorical) + 1)
        ]
        for row in self.rows:
            if row.part != excluded_subset:
                rows_by_position[row.position].append(row)
        stats = list(map(_merge_stats, self.numerical, rows_by_position))
        levels = list(
            map(_merge_levels, self.categorical, rows_by_position[len(stats) :])
        )
        return sum(row.n for row in rows_by_position[-1]), stats, levels


def _merge_stats(column: str, rows: Sequence[Row]) -> ColumnStats:
    if not rows:
        return ColumnStats(column)
    n = sum(r.n for r in rows)
    low = min(r.low for r in rows)
    high = max(r.high for r in rows)
    mean, sum_squared_deviations = low, 0.0
    if low < high:
        mean = sum(r.n / n * r.mean for r in rows)
        sum_squared_deviations = sum(
            r.n * (r.variance + (r.mean - mean) * (r.mean - mean)) for r in rows
        )
    stddev = math.sqrt(sum_squared_deviations / (n - 1)) if n > 1 else None
    return ColumnStats(column, n, 0, n, mean, stddev, low, high)


def _merge_levels(column: str, rows: Sequence[Row]) -> Levels:
    counts = Counter()
    for row in rows:
        counts[row.level] += row.n
    return Levels(
        column, len(counts), sorted(counts, key=lambda level: (-counts[level], level))
    )
