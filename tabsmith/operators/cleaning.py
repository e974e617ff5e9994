"""Outlier clamping (winsorization) and missing value imputation.

Each step is fitted once and can then be applied to any table or micro-batch, so that new rows
never influence the statistics they are cleaned with.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from tabsmith.functions import sql
from tabsmith.operators.skew import lookup_join
from tabsmith.operators.statistics import describe_columns
from tabsmith.sources.storage import (
    materialize,
    read_json,
    create_small_dataframe,
    write_json,
)


@dataclass(frozen=True)
class CutPoints:
    """The finite value count of each column, and its low and high cut points, if any."""

    columns: Mapping[str, tuple[int, float | None, float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        tail: float = 0.005,
        rel_error: float = 1e-4,
    ) -> "CutPoints":
        """Compute the ``tail`` and ``1 - tail`` quantiles, exactly if ``rel_error`` is 0."""
        if not 0 <= rel_error < tail <= 0.5:
            raise ValueError(
                "expected 0 <= rel_error < tail <= 0.5, or nothing may be clamped"
            )
        stats = describe_columns(df, columns, (tail, round(1 - tail, 15)), rel_error)
        return cls({column.name: (column.n, *column.quantiles) for column in stats})

    def clamp(self, df: DataFrame) -> DataFrame:
        """Cast values to double and clamp them to the cut points. Null and NaN are unchanged."""
        clamped_columns = {}
        for column, (_, low, high) in self.columns.items():
            value = sql.as_double(column)
            low = sql.number(low)
            high = sql.number(high)
            clamped_columns[column] = expr(
                f"CASE WHEN {value} < {low} THEN {low}"
                f" WHEN {value} > {high} AND NOT isnan({value}) THEN {high} ELSE {value} END"
            )
        return df.withColumns(clamped_columns)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the cut points as a DataFrame of ``column_name, n, low, high``."""
        rows = [(column, *stats) for column, stats in self.columns.items()]
        return create_small_dataframe(
            spark, rows, "column_name string, n bigint, low double, high double"
        )


@dataclass(frozen=True)
class GroupMeans:
    """A lookup ``table`` with the means of ``columns``, one row per ``by`` group."""

    by: Sequence[str]
    columns: Sequence[str]
    table: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str]
    ) -> "GroupMeans":
        """Average each group's finite values. Supports null keys and any number of groups."""
        mean_aggs = sql.aliased_columns(
            **{column: f"avg({sql.finite_or_null(column)})" for column in columns}
        )
        return cls(by, columns, materialize(df.groupBy(*sql.names(by)).agg(*mean_aggs)))

    def fill(self, df: DataFrame) -> DataFrame:
        """Replace null and NaN with the group's mean, or with null if the group has none.

        Imputed columns are cast to double. All rows, other columns and column order are preserved.
        """
        mean_aliases = {
            column: f"_mean_{index}" for index, column in enumerate(self.columns)
        }
        imputed_columns = {
            column: expr(
                f"coalesce(nanvl({sql.as_double(column)}, NULL), {mean_alias})"
            )
            for column, mean_alias in mean_aliases.items()
        }
        joined_df = lookup_join(
            df, self.table.withColumnsRenamed(mean_aliases), self.by, match_nulls=True
        )
        return joined_df.withColumns(imputed_columns).drop(*mean_aliases.values())


@dataclass(frozen=True)
class Cleaner:
    """Clamps outliers and then imputes missing values, using statistics fitted on historical data.

    ``fallbacks`` maps columns to the value to impute when a row's group has no mean.
    """

    cut_points: CutPoints
    group_means: GroupMeans
    fallbacks: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        history_df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str],
        tail: float = 0.005,
        rel_error: float = 1e-4,
        fill_all: bool = False,
    ) -> "Cleaner":
        """Fit the cut points, then the group means of the finite values after clamping.

        With ``fill_all``, groups without a mean fall back to the global mean, or 0 if it is null.
        """
        cut_points = CutPoints.fit(history_df, columns, tail, rel_error)
        finite_df = history_df.withColumns(
            {column: expr(sql.finite_or_null(column)) for column in columns}
        )
        clamped_df = cut_points.clamp(finite_df)
        global_means = (f"coalesce(avg({column}), 0D)" for column in sql.names(columns))
        fallbacks = (
            dict(zip(columns, clamped_df.selectExpr(*global_means).first()))
            if fill_all
            else {}
        )
        return cls(cut_points, GroupMeans.fit(clamped_df, columns, by), fallbacks)

    def clean(self, df: DataFrame) -> DataFrame:
        """Clamp outliers and impute missing values."""
        fallback_columns = {
            name: coalesce(sql.name(name), lit(v)) for name, v in self.fallbacks.items()
        }
        return self.group_means.fill(self.cut_points.clamp(df)).withColumns(
            fallback_columns
        )

    def save(self, path: str) -> None:
        """Save the cleaner to a new directory."""
        group_means = self.group_means
        metadata = {
            "by": list(group_means.by),
            "cut_points": self.cut_points.columns,
            "fallbacks": self.fallbacks,
        }
        write_json(group_means.table.sparkSession, f"{path}/cleaner.json", metadata)
        group_means.table.write.parquet(f"{path}/group_means")

    @classmethod
    def load(cls, path: str) -> "Cleaner":
        """Load a cleaner written by ``save``."""
        spark = SparkSession.active()
        metadata = read_json(spark, f"{path}/cleaner.json")
        columns = {
            column: tuple(stats) for column, stats in metadata["cut_points"].items()
        }
        means_df = spark.read.parquet(f"{path}/group_means")
        group_means = GroupMeans(metadata["by"], list(columns), means_df)
        return cls(CutPoints(columns), group_means, metadata.get("fallbacks", {}))


def winsorize(
    df: DataFrame, columns: Sequence[str], tail: float = 0.005, rel_error: float = 1e-4
) -> tuple[DataFrame, CutPoints]:
    """Clamp columns to their tail quantiles; return the full DataFrame and the cut points."""
    cut_points = CutPoints.fit(df, columns, tail, rel_error)
    return cut_points.clamp(df), cut_points


def impute_group_mean(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    drop_null_keys: bool = False,
) -> DataFrame:
    """Fill missing values with their group's mean. Null keys form a group unless dropped."""
    if drop_null_keys:
        df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in sql.names(by)))
    return GroupMeans.fit(df, columns, by).fill(df)


def with_missing_count(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add a column counting each row's missing values across ``columns``."""
    missing_flags = (f"int({sql.is_missing(df.schema[column])})" for column in columns)
    return df.withColumn(output_column, expr(" + ".join(missing_flags)))
