"""Unpivot numeric columns to long format so operators can process any number in a single scan."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get

from tabsmith.functions import sql


def stack(
    df: DataFrame, expressions: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and expression, returning ``keep, _position, _value``.

    Downstream query plans stay the same size regardless of the number of input columns.
    """
    values = sql.double_array(expressions)
    return df.selectExpr(
        *sql.names(keep), f"posexplode({values}) AS (_position, _value)"
    )


def stack_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns, keeping only finite values."""
    return stack(df, map(sql.as_double, columns), keep).filter(sql.is_finite("_value"))


def literal_by_position(values: Iterable[float | None]) -> str:
    """Return SQL that looks up a literal for each unpivoted column by ``_position``."""
    return f"{sql.double_array_literal(values)}[_position]"


def column_name_at(names: Sequence[str], position_col: str = "_position") -> Column:
    """Look up the column name at the index given by ``position_col``."""
    return get(sql.array_literal(names, "array<string>"), position_col)
