"""Data profiling: missing value counts and summary statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabsmith.functions import sql
from tabsmith.operators.reshape import column_name_at
from tabsmith.operators.statistics import QUARTILES, ColumnStats, describe_columns
from tabsmith.sources.storage import create_small_dataframe


def null_profile(df: DataFrame) -> DataFrame:
    """Compute the count and fraction of missing values per column in a single scan.

    Returns ``column_name, n_rows, n_missing, missing_fraction, rank``. The column with the most
    missing values has rank 1, and ties keep the input column order. The fraction is null for an
    empty DataFrame.
    """
    sorted_counts_expr = (
        "sort_array(transform(missing, (n, i) -> struct(-n AS order, i, n)))"
    )
    return (
        missing_counts(df, df.columns)
        .selectExpr("n_rows", f"posexplode({sorted_counts_expr}) AS (place, entry)")
        .select(
            column_name_at(df.columns, "entry.i").alias("column_name"),
            "n_rows",
            *sql.aliased_columns(
                n_missing="entry.n",
                missing_fraction="try_divide(entry.n, n_rows)",
                rank="place + 1",
            ),
        )
    )


def grouped_null_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Profile missing values per group in a batch or streaming DataFrame.

    Returns ``by, column_name, n_rows, n_missing, missing_fraction``.
    """
    return (
        missing_counts(df, columns, by)
        .selectExpr("*", "posexplode(missing) AS (_position, n_missing)")
        .select(
            *sql.names(by),
            column_name_at(columns).alias("column_name"),
            "n_rows",
            "n_missing",
            *sql.aliased_columns(missing_fraction="try_divide(n_missing, n_rows)"),
        )
    )


def missing_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and a ``missing`` array of per-column missing counts for each group."""
    counts = ", ".join(
        f"count_if({sql.is_missing(df.schema[column])})" for column in columns
    )
    return df.groupBy(*sql.names(by)).agg(
        *sql.aliased_columns(n_rows="count(*)", missing=f"array({counts})")
    )


def summary_stats(
    df: DataFrame, columns: Sequence[str], rel_error: float = 0.01
) -> DataFrame:
    """Compute summary statistics over each column's finite values.

    Returns ``column_name, n, mean, stddev, min, q1, median, q3, max``. The quartiles are observed
    values with a rank error of at most ``rel_error * n``.
    """
    return summary_frame(
        df.sparkSession, describe_columns(df, columns, QUARTILES, rel_error)
    )


def summary_frame(spark: SparkSession, stats: Sequence[ColumnStats]) -> DataFrame:
    """Build the ``summary_stats`` output from precomputed statistics that include quartiles."""
    return create_small_dataframe(
        spark,
        [(s.name, s.n, s.mean, s.stddev, s.min, *s.quantiles, s.max) for s in stats],
        "column_name string, n bigint, mean double, stddev double,"
        " min double, q1 double, median double, q3 double, max double",
    )


def quantile_table(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rel_error: float = 0.0,
) -> DataFrame:
    """Compute quantiles per column. Results are exact when ``rel_error`` is 0.

    Returns ``column_name, probability, n, quantile_value``.
    """
    return create_small_dataframe(
        df.sparkSession,
        [
            (stats.name, float(probability), stats.n, value)
            for stats in describe_columns(df, columns, probabilities, rel_error)
            for probability, value in zip(probabilities, stats.quantiles)
        ],
        "column_name string, probability double, n bigint, quantile_value double",
    )


def grouped_moments(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute counts, moments and range per group in a batch or streaming DataFrame.

    Returns ``by, n_rows, n_missing, n, mean, stddev, min, max``.
    """
    return df.groupBy(*sql.names(by)).agg(
        *sql.aliased_columns(**_moment_aggregates(df, column))
    )


def grouped_summary(
    df: DataFrame, column: str, by: Sequence[str], rel_error: float = 0.01
) -> DataFrame:
    """Compute ``grouped_moments`` plus ``q1, median, q3`` for any number of groups of any size.

    The quartiles are approximated from a sketch that each task builds before the shuffle. For exact
    per-group quartiles, see ``outliers.grouped_outlier_report``.
    """
    if rel_error <= 0:
        raise ValueError("rel_error must be positive")
    quartiles = (
        f"percentile_approx({sql.finite_or_null(column)}, {sql.double_array_literal(QUARTILES)},"
        f" {math.ceil(2 / rel_error)})"
    )
    return (
        df.groupBy(*sql.names(by))
        .agg(
            *sql.aliased_columns(**_moment_aggregates(df, column)),
            expr(f"{quartiles} AS _quartiles"),
        )
        .selectExpr(
            "* EXCEPT (max, _quartiles)",
            "_quartiles[0] AS q1",
            "_quartiles[1] AS median",
            "_quartiles[2] AS q3",
            "max",
        )
    )


def _moment_aggregates(df: DataFrame, column: str) -> dict[str, str]:
    value = sql.finite_or_null(column)
    return {
        "n_rows": "count(*)",
        "n_missing": f"count_if({sql.is_missing(df.schema[column])})",
        "n": f"count({value})",
        "mean": f"avg({value})",
        "stddev": f"stddev_samp({value})",
        "min": f"min({value})",
        "max": f"max({value})",
    }
