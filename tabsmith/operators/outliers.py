"""Outlier detection by Tukey's rule: finite values more than k * IQR below Q1 or above Q3.

A value exactly on a fence is not an outlier.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tabsmith.functions import sql
from tabsmith.operators.ordering import running_totals
from tabsmith.operators.reshape import literal_by_position, stack_finite_values
from tabsmith.operators.skew import find_hot_keys
from tabsmith.operators.statistics import QUARTILES, describe_columns, quantile_position
from tabsmith.sources.storage import materialize, create_small_dataframe

# The sorted positions ceil(n/4), ceil(n/2) and ceil(3n/4), in integer arithmetic.
_QUARTILE_POSITIONS = {
    "q1": "(n + 3) div 4",
    "median": "(n + 1) div 2",
    "q3": "(3 * n + 3) div 4",
}


@dataclass(frozen=True)
class TrimResult:
    """The rows remaining after trimming, and a ``history`` with one row per iteration."""

    remaining: DataFrame
    history: DataFrame


def tukey_fences(
    q1: float | None, q3: float | None, k: float
) -> tuple[float | None, float | None]:
    """Return the lower and upper fences, or ``(None, None)`` if either quartile is missing."""
    if q1 is None or q3 is None:
        return None, None
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def column_profile(
    df: DataFrame, columns: Sequence[str], k: float = 1.5, rel_error: float = 0.01
) -> DataFrame:
    """Return missing counts, moments, quartiles, fences and outlier counts, one row per column.

    All columns share one scan for the quartiles and another for the exact outlier counts.
    """
    stats = describe_columns(df, columns, QUARTILES, rel_error)
    fences = [
        tukey_fences(column.quantiles[0], column.quantiles[2], k) for column in stats
    ]
    is_low = f"_value < {literal_by_position(low for low, _ in fences)}"
    is_high = f"_value > {literal_by_position(high for _, high in fences)}"
    counts_df = (
        stack_finite_values(df, columns)
        .filter(f"{is_low} OR {is_high}")
        .groupBy("_position")
        .agg(
            *sql.aliased_columns(
                n_low=f"count_if({is_low})", n_high=f"count_if({is_high})"
            )
        )
    )
    counts = {
        position: (n_low, n_high) for position, n_low, n_high in counts_df.collect()
    }
    return create_small_dataframe(
        df.sparkSession,
        [
            (
                s.name,
                s.n_rows,
                s.n_missing,
                s.n,
                s.mean,
                s.stddev,
                s.min,
                *s.quantiles,
                s.max,
            )
            + fences[position]
            + counts.get(position, (0, 0))
            for position, s in enumerate(stats)
        ],
        "column_name string, n_rows bigint, n_missing bigint, n bigint, mean double, stddev double,"
        " min double, q1 double, median double, q3 double, max double,"
        " low_fence double, high_fence double, n_low bigint, n_high bigint",
    )


def outlier_report(
    df: DataFrame, columns: Sequence[str], k: float = 1.5, rel_error: float = 0.01
) -> DataFrame:
    """Return each column's quartiles, fences, and low and high outlier counts and percentages.

    Percentages are relative to all rows, including those with missing values.
    """
    return column_profile(df, columns, k, rel_error).selectExpr(
        "* EXCEPT (n_missing, n, mean, stddev)",
        "try_divide(100D * n_low, n_rows) AS pct_low",
        "try_divide(100D * n_high, n_rows) AS pct_high",
    )


def outlier_rows(
    df: DataFrame, column: str, k: float = 1.5, rel_error: float = 0.01
) -> DataFrame:
    """Return outlier rows with ``side`` ('low' or 'high'), ``low_fence`` and ``high_fence``."""
    [stats] = describe_columns(df, [column], (0.25, 0.75), rel_error)
    low, high = map(sql.number, tukey_fences(*stats.quantiles, k))
    value = sql.as_double(column)
    is_outlier = f"{sql.is_finite(column)} AND ({value} < {low} OR {value} > {high})"
    return df.filter(is_outlier).selectExpr(
        "*",
        f"IF({value} < {low}, 'low', 'high') AS side",
        f"{low} AS low_fence",
        f"{high} AS high_fence",
    )


def grouped_outlier_report(
    df: DataFrame, column: str, by: Sequence[str], k: float = 1.5
) -> DataFrame:
    """Return exact ``by, n, q1, median, q3, n_low, n_high`` for each group with a finite value.

    Regular groups are sorted within one task. Groups with hot keys are range-partitioned by value.
    """
    values_df = df.selectExpr(*sql.names(by), f"{sql.as_double(column)} AS _value")
    values_df = values_df.filter(sql.is_finite("_value"))
    hot_keys = find_hot_keys(values_df, by)
    if not hot_keys:
        return _count_outliers(_with_local_quartiles(values_df, by), by, k)
    regular_df = _with_local_quartiles(
        values_df.filter(f"NOT {hot_keys.predicate}"), by
    )
    skewed_df = _with_distributed_quartiles(values_df.filter(hot_keys.predicate), by)
    return _count_outliers(regular_df, by, k).unionByName(
        _count_outliers(skewed_df, by, k)
    )


def _with_local_quartiles(df: DataFrame, by: Sequence[str]) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(sql.names(by))}"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return df.selectExpr(
        "*",
        "1L AS copies",
        f"row_number() OVER ({partition_clause} ORDER BY _value) AS _place",
        f"count(*) OVER ({partition_clause} ORDER BY _value {unbounded_frame}) AS n",
    ).selectExpr(
        "*",
        *(
            f"max(IF(_place = {position}, _value, NULL)) OVER ({partition_clause}) AS {quartile}"
            for quartile, position in _QUARTILE_POSITIONS.items()
        ),
    )


def _with_distributed_quartiles(df: DataFrame, by: Sequence[str]) -> DataFrame:
    group_key = expr(f"{sql.group_key(by)} AS _group")
    quartile_exprs = {
        quartile: f"min(IF(copies_through >= {position}, _value, NULL))"
        for quartile, position in _QUARTILE_POSITIONS.items()
    }
    quartiles_df = (
        running_totals(df, "_value", {"copies": "count(*)"}, by)
        .withColumnRenamed("copies_total", "n")
        .groupBy(group_key)
        .agg(*sql.aliased_columns(n="max(n)", **quartile_exprs))
    )
    value_counts_df = df.groupBy(*sql.names(by), "_value").agg(
        *sql.aliased_columns(copies="count(*)")
    )
    # Safe to broadcast: there is one row per hot key, and find_hot_keys caps the number of keys.
    return value_counts_df.select("*", group_key).join(
        broadcast(quartiles_df), "_group"
    )


def _count_outliers(df: DataFrame, by: Sequence[str], k: float) -> DataFrame:
    fence_offset = f"{sql.number(k)} * (q3 - q1)"
    return df.groupBy(*sql.names(by)).agg(
        *sql.aliased_columns(
            **{stat: f"max({stat})" for stat in ("n", *_QUARTILE_POSITIONS)},
            n_low=f"sum(IF(_value < q1 - {fence_offset}, copies, 0))",
            n_high=f"sum(IF(_value > q3 + {fence_offset}, copies, 0))",
        )
    )


def trim_until_stable(df: DataFrame, column: str, k: float = 1.5) -> TrimResult:
    """Remove outliers and recompute the fences from exact quartiles until no outliers remain.

    The remaining values are always contiguous in sort order, so they are counted and sorted once.
    Each iteration only looks up two positions and counts the values it removes.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    values_df = df.selectExpr(f"{sql.as_double(column)} AS value").filter(
        sql.is_finite("value")
    )
    cumulative_df = materialize(
        running_totals(values_df, "value", {"n": "count(*)"}).selectExpr(
            "value", "n", "n_through - n AS n_before", "n_through"
        )
    )
    [(n,)] = cumulative_df.selectExpr("sum(n)").collect()
    low, high, n_removed_low = -math.inf, math.inf, 0
    history = []
    while n:
        positions = [
            n_removed_low + quantile_position(n, probability)
            for probability in (0.25, 0.75)
        ]
        q1, q3 = _values_at(cumulative_df, positions)
        low_fence, high_fence = tukey_fences(q1, q3, k)
        n_low, n_high = _count_between(cumulative_df, low, low_fence, high_fence, high)
        history.append(
            (len(history) + 1, n, q1, q3, low_fence, high_fence, n_low, n_high)
        )
        if n_low + n_high == 0:
            break
        low = max(low, low_fence)
        high = min(high, high_fence)
        n_removed_low += n_low
        n -= n_low + n_high

    in_bounds = (
        f"{sql.as_double(column)} BETWEEN {sql.number(low)} AND {sql.number(high)}"
    )
    return TrimResult(
        df.filter(f"{sql.is_finite(column)} AND {in_bounds}"),
        create_small_dataframe(
            df.sparkSession,
            history,
            "round_no int, n bigint, q1 double, q3 double,"
            " low_fence double, high_fence double, n_low bigint, n_high bigint",
        ),
    )


def _values_at(cumulative_df: DataFrame, positions: Sequence[int]) -> list[float]:
    contains_position = " OR ".join(
        f"(n_before < {p} AND n_through >= {p})" for p in positions
    )
    rows = cumulative_df.filter(contains_position).collect()
    return [
        min(row.value for row in rows if row.n_through >= position)
        for position in positions
    ]


def _count_between(
    cumulative_df: DataFrame,
    low: float,
    low_fence: float,
    high_fence: float,
    high: float,
) -> tuple[int, int]:
    is_low = f"value >= {sql.number(low)} AND value < {sql.number(low_fence)}"
    is_high = f"value > {sql.number(high_fence)} AND value <= {sql.number(high)}"
    [(n_low, n_high)] = (
        cumulative_df.filter(f"{is_low} OR {is_high}")
        .selectExpr(f"sum(IF({is_low}, n, 0))", f"sum(IF({is_high}, n, 0))")
        .collect()
    )
    return n_low or 0, n_high or 0
