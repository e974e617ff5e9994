"""Indexing and one-hot encoding for categorical columns of any cardinality.

Levels are a column's distinct non-null values, compared exactly as strings. They are indexed from 0
by descending frequency, with ties broken in ascending code point order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, expr, lit, raise_error

from tabsmith.functions import sql
from tabsmith.operators.ordering import with_row_number
from tabsmith.operators.skew import lookup_join
from tabsmith.sources.storage import create_small_dataframe

# Up to this many levels are collected to the driver as a list; larger sets stay in a DataFrame.
MAX_COLLECTED_LEVELS = 10_000
# Up to this many levels are searched in an array literal, most frequent first; more use a join.
MAX_SEARCHED = 32


@dataclass(frozen=True)
class Levels:
    """A column's ``count`` levels, as an ordered list or a ``level, index`` DataFrame."""

    column: str
    count: int
    values: Sequence[str] | DataFrame

    @property
    def dummies(self) -> int:
        """The number of dummy variables: one per level, dropping the last."""
        return max(self.count - 1, 0)

    def dummy_values(self, index: str) -> list[str]:
        """Return a SQL expression per dummy variable, given the level index column ``index``."""
        return [f"double({index} = {slot})" for slot in range(self.dummies)]

    def dummy_array(self, index: str) -> str:
        """Return SQL for the one-hot array. The expression stays short at any cardinality."""
        if self.count <= MAX_SEARCHED:
            return sql.double_array(self.dummy_values(index))
        trailing_zeros = f"array_repeat(0D, {self.dummies} - {index} - 1)"
        one_hot = f"concat(array_repeat(0D, {index}), array(1D), {trailing_zeros})"
        return (
            f"IF({index} < {self.dummies}, {one_hot}, array_repeat(0D, {self.dummies}))"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the levels as a ``level, index`` DataFrame."""
        if isinstance(self.values, DataFrame):
            return self.values
        return create_small_dataframe(
            spark, zip(self.values, range(self.count)), "level string, index int"
        )

    def to_list(self) -> list[str]:
        """Collect the levels to the driver in order. Use only when a model must hold them all."""
        if isinstance(self.values, DataFrame):
            return [
                level
                for _, level in sorted(self.values.select("index", "level").collect())
            ]
        return list(self.values)

    def with_index(self, df: DataFrame, output: str, strict: bool = False) -> DataFrame:
        """Add each row's level index as the column ``output``.

        Null and unseen values get ``count``, one past the last, or fail the job if ``strict``.
        """
        string_value = expr(f"string({sql.name(self.column)})")
        if self.count <= MAX_SEARCHED:
            levels_array = sql.array_literal(self.to_list(), "array<string>")
            indexed_df = df.withColumn(
                "_found", array_position(levels_array, string_value)
            )
            index = expr("IF(_found > 0, int(_found) - 1, NULL)")
        else:
            lookup_df = self.to_frame(df.sparkSession).selectExpr(
                "level AS _level", "index AS _found"
            )
            indexed_df = lookup_join(
                df.withColumn("_level", string_value), lookup_df, ["_level"]
            )
            index = expr("_found")
        error_message = f"{self.column} has a value that is not one of its levels"
        fallback = raise_error(error_message) if strict else lit(self.count)
        return indexed_df.withColumn(output, coalesce(index, fallback)).drop(
            "_level", "_found"
        )


def fit_levels(df: DataFrame, columns: Sequence[str]) -> list[Levels]:
    """Count and order the levels of all columns in one scan."""
    if not columns:
        return []
    string_values = sql.array(f"string({column})" for column in sql.names(columns))
    counts_df = (
        df.selectExpr(f"posexplode({string_values}) AS (position, level)")
        .filter("level IS NOT NULL")
        .groupBy("position", "level")
        .agg(*sql.aliased_columns(rarity="-count(*)"))
        .select("position", "rarity", "level")
    )
    rows = counts_df.head(MAX_COLLECTED_LEVELS + 1)
    if len(rows) > MAX_COLLECTED_LEVELS:
        return _fit_high_cardinality_levels(counts_df, columns)
    levels_by_column: list[list[str]] = [[] for _ in columns]
    for position, _, level in sorted(rows):
        levels_by_column[position].append(level)
    return [
        Levels(column, len(values), values)
        for column, values in zip(columns, levels_by_column)
    ]


def _fit_high_cardinality_levels(
    counts_df: DataFrame, columns: Sequence[str]
) -> list[Levels]:
    numbered_df = with_row_number(counts_df, counts_df.columns, "number")
    cardinalities = dict(numbered_df.groupBy("position").count().collect())
    fitted_levels, offset = [], 0
    for position, column in enumerate(columns):
        column_df = numbered_df.filter(f"position = {position}")
        levels_df = column_df.selectExpr("level", f"int(number - {offset}) AS index")
        levels = Levels(column, cardinalities.get(position, 0), levels_df)
        can_collect = levels.count <= MAX_COLLECTED_LEVELS
        fitted_levels.append(
            Levels(column, levels.count, levels.to_list()) if can_collect else levels
        )
        offset += levels.count
    return fitted_levels


def index_categories(
    df: DataFrame, fitted_levels: Sequence[Levels], strict: bool = False
) -> DataFrame:
    """Add ``indexed_<column>`` for each fitted column, as in ``Levels.with_index``."""
    for levels in fitted_levels:
        df = levels.with_index(df, f"indexed_{levels.column}", strict)
    return df


def one_hot_encode(
    df: DataFrame, fitted_levels: Sequence[Levels], strict: bool = False
) -> DataFrame:
    """Add the one-hot array ``one_hot_<column>`` and its active index ``slot_<column>``.

    The last level encodes as all zeros with a null slot. So do null and unseen values, which
    instead fail the job if ``strict``.
    """
    for levels in fitted_levels:
        encoded_columns = {
            f"one_hot_{levels.column}": expr(levels.dummy_array("_index")),
            f"slot_{levels.column}": expr(
                f"IF(_index < {levels.dummies}, _index, NULL)"
            ),
        }
        df = (
            levels.with_index(df, "_index", strict)
            .withColumns(encoded_columns)
            .drop("_index")
        )
    return df
