"""Compute counts, moments and quantiles for many columns at once.

Quantiles use iterative histogram refinement. The first scan bins each column into cells of equal
width on a log scale and locates the cell containing the target rank. That cell's minimum or maximum
is returned if it is within the error tolerance. Otherwise, another scan subdivides only that cell.
Only per-cell aggregates are shuffled, the tolerance may be zero, and the quantiles are independent
of partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tabsmith.functions import sql
from tabsmith.operators.reshape import literal_by_position, stack

QUARTILES = (0.25, 0.5, 0.75)

# Initial cells have a relative width under 1%. No double's logarithm is below -745, so cell indices
# increase with the value, and a column has fewer than 400,000 cells regardless of row count.
_LOG_CELL = "bigint(sign(_value)) * floor((ln(abs(_value)) + 750) * 128)"
# Number of subcells that each refinement scan splits a cell into.
_SUBCELLS = 4096

_BASE_AGGS = {
    "n_rows": "count(*)",
    "n_missing": "count_if(_missing)",
    "n": "count(_value)",
    "min": "min(_value)",
    "max": "max(_value)",
    "mean": "avg(_value)",
    "squares": "var_pop(_value) * count(_value)",
}


@dataclass(frozen=True)
class ColumnStats:
    """Summary statistics for one column. Fields from ``n`` onward cover only finite values."""

    name: str
    n_rows: int = 0
    n_missing: int = 0
    n: int = 0
    mean: float | None = None
    stddev: float | None = None
    min: float | None = None
    max: float | None = None
    quantiles: tuple[float | None, ...] = ()

    @property
    def varies(self) -> bool:
        """Whether there are at least two distinct finite values."""
        return self.min != self.max


@dataclass(frozen=True)
class _Search:
    """State of a quantile search for rank ``position`` among the ``n`` values in ``[low, high]``."""

    column: str
    slack: int
    position: int
    n: int
    low: float
    high: float

    @property
    def answer(self) -> float | None:
        """The nearest bound if it is within ``slack`` ranks or the bounds are equal, else None."""
        rank_error, value = min(
            (self.position - 1, self.low), (self.n - self.position, self.high)
        )
        return value if rank_error <= self.slack or self.low == self.high else None

    def narrowed(self, cells: Sequence[Row]) -> "_Search":
        """Return a copy narrowed to the histogram cell containing the target rank."""
        cell = next(c for c in cells if c.before < self.position <= c.before + c.n)
        rank_in_cell = self.position - cell.before
        return replace(
            self, position=rank_in_cell, n=cell.n, low=cell["min"], high=cell["max"]
        )


def quantile_position(n: int, probability: float) -> int:
    """Return the 1-based rank ``ceil(n * probability)``, treating the probability as an exact decimal."""
    return max(1, math.ceil(n * Fraction(str(probability))))


def describe_columns(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (),
    rel_error: float = 0.01,
) -> list[ColumnStats]:
    """Compute statistics for numeric columns, usually in one scan, or two if ``rel_error`` is near 0.

    Each quantile is an observed value within ``rel_error * n`` ranks of ``quantile_position``. All
    other statistics are exact, and ``stddev`` is the sample standard deviation.
    """
    if not all(0 <= fraction <= 1 for fraction in (*probabilities, rel_error)):
        raise ValueError("probabilities and rel_error must lie from 0 to 1")
    if not sql.names(columns):
        return []
    values_df = stack(df, map(sql.as_double, columns)).selectExpr(
        "_position",
        f"{sql.finite_or_null('_value')} AS _value",
        "_value IS NULL OR isnan(_value) _missing",
    )
    if probabilities:
        aggregates = _count_cells(
            values_df, _LOG_CELL, sql.double_array_literal(map(float, probabilities))
        )
    else:
        totals_df = values_df.groupBy("_position").agg(
            *sql.aliased_columns(**_BASE_AGGS)
        )
        aggregates = {row["_position"]: row for row in totals_df.collect()}

    searches = {}
    for index, row in aggregates.items():
        for probability in probabilities if row.n else ():
            rank = quantile_position(row.n, probability)
            rank_tolerance = int(rel_error * row.n)
            initial_search = _Search(
                columns[index], rank_tolerance, rank, row.n, row["min"], row["max"]
            )
            searches[index, probability] = initial_search.narrowed(row.cells)
    quantiles = dict(
        zip(searches, _resolve_quantile_searches(df, list(searches.values())))
    )
    return [
        _build_column_stats(
            column,
            aggregates.get(index),
            [quantiles.get((index, p)) for p in probabilities],
        )
        for index, column in enumerate(columns)
    ]


def _build_column_stats(
    name: str, row: Row | None, quantiles: Sequence[float | None]
) -> ColumnStats:
    if row is None:
        return ColumnStats(name, quantiles=tuple(quantiles))
    low, high = row["min"], row["max"]
    mean, sum_squared_deviations = (
        (row.mean, row.squares) if low != high else (low, 0.0)
    )
    stddev = math.sqrt(sum_squared_deviations / (row.n - 1)) if row.n > 1 else None
    return ColumnStats(
        name,
        row.n_rows,
        row.n_missing,
        row.n,
        mean,
        stddev,
        low,
        high,
        tuple(quantiles),
    )


def _resolve_quantile_searches(df: DataFrame, searches: list[_Search]) -> list[float]:
    """Refine all pending searches with one shared scan per iteration and return the quantiles."""
    while pending := {
        i: search for i, search in enumerate(searches) if search.answer is None
    }:
        low = literal_by_position(search.low for search in pending.values())
        high = literal_by_position(search.high for search in pending.values())
        probability = literal_by_position(
            search.position / search.n for search in pending.values()
        )
        values_df = (
            stack(df, (sql.as_double(search.column) for search in pending.values()))
            .filter(f"_value >= {low} AND _value <= {high}")
            .selectExpr("*", "false AS _missing")
        )
        subcell_expr = f"floor((_value - {low}) / ({high} - {low}) * {_SUBCELLS})"
        aggregates = _count_cells(values_df, subcell_expr, f"array({probability})")
        for position, (index, search) in enumerate(pending.items()):
            searches[index] = search.narrowed(aggregates[position].cells)
    return [search.answer for search in searches]


def _count_cells(
    values_df: DataFrame, cell_expr: str, probabilities_expr: str
) -> dict[int, Row]:
    """Collect each unpivoted column's totals and the histogram ``cells`` near the target quantiles."""
    partition_clause = "PARTITION BY _position"
    is_near_quantile = f"exists({probabilities_expr}, share -> abs(share * n_all - before - n / 2) <= n / 2 + 1)"
    totals_df = (
        values_df.groupBy("_position", expr(f"{cell_expr} AS _cell"))
        .agg(*sql.aliased_columns(**_BASE_AGGS))
        .selectExpr(
            "*",
            f"sum(n) OVER ({partition_clause} ORDER BY min ROWS UNBOUNDED PRECEDING) - n AS before",
            f"sum(n) OVER ({partition_clause}) AS n_all",
            f"try_divide(sum(n * mean) OVER ({partition_clause}), sum(n) OVER ({partition_clause})) AS mean_all",
        )
        .groupBy("_position")
        .agg(
            *sql.aliased_columns(
                n_rows="sum(n_rows)",
                n_missing="sum(n_missing)",
                n="sum(n)",
                min="min(min)",
                max="max(max)",
                mean="max(mean_all)",
                squares="sum(squares + n * (mean - mean_all) * (mean - mean_all))",
                cells=f"collect_list(IF({is_near_quantile}, struct(before, n, min, max), NULL))",
            )
        )
    )
    return {row["_position"]: row for row in totals_df.collect()}
