"""SQL fragments for expressions that are repeated over many columns.

Each ``Column`` call is a Py4J round trip to the JVM, which adds up to seconds on a wide table.
A SQL string is sent only once.

Two terms are used throughout the library. A value is *missing* if it is null, or NaN in a
floating-point column. It is *finite* if it is neither missing nor infinite.
"""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, from_json, get, lit, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
)


def name(column: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> list[str]:
    """Quote several column names."""
    if isinstance(columns, str):
        raise TypeError(f"expected a list of column names, got the string {columns!r}")
    return [name(column) for column in columns]


def group_key(columns: Iterable[str]) -> str:
    """Combine zero or more columns into a struct for use as a null-safe key."""
    return f"struct({', '.join(names(columns)) or '0'})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``alias="SQL"`` pairs to columns for ``agg`` and ``select``."""
    return [
        expr(f"{expression} AS {name(alias)}")
        for alias, expression in expressions.items()
    ]


def number(value: float | None) -> str:
    """Format a double literal that Spark parses without loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_array_literal(values: Iterable[float | None]) -> str:
    """Build an ``array<double>`` literal."""
    return double_array(number(value) for value in values)


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal of any length. Strings bypass the SQL parser and need no escaping."""
    return from_json(lit(json.dumps(list(values))), data_type)


def array(expressions: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(expressions)})"


def double_array(expressions: Iterable[str]) -> str:
    """Build an ``array<double>`` from SQL expressions, preserving the type when empty."""
    return f"CAST({array(expressions)} AS array<double>)"


def as_double(column: str) -> str:
    """Cast a numeric or boolean column to double."""
    return f"double({name(column)})"


def is_finite(column: str) -> str:
    """Test whether the value is finite, propagating nulls. Spark orders NaN above infinity."""
    return f"(abs({as_double(column)}) < double('inf'))"


def all_finite(columns: Iterable[str]) -> str:
    """Build a predicate matching rows where all the given columns are finite."""
    return " AND ".join(is_finite(column) for column in columns) or "true"


def finite_or_null(column: str) -> str:
    """Cast the column to double, replacing non-finite values with null."""
    return f"IF({is_finite(column)}, {as_double(column)}, NULL)"


def is_missing(field: StructField) -> str:
    """Build a predicate matching missing values in a column of any type."""
    column = name(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL)"


def search_sorted(sorted_array: Column, max_length: int, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` using binary search.

    ``sorted_array`` must be ascending and have at most ``max_length`` elements.
    """
    steps = array(
        str(1 << bit) for bit in reversed(range(max(max_length.bit_length(), 1)))
    )

    def advance(pos: Column, step: Column) -> Column:
        return when(get(sorted_array, pos + step - 1) <= value, pos + step).otherwise(
            pos
        )

    return aggregate(expr(steps), lit(0), advance)


def require_no_column_conflicts(columns: Iterable[str], outputs: Iterable[str]) -> None:
    """Raise ``ValueError`` if an output would overwrite an existing column, ignoring case."""
    if conflicts := {column.lower() for column in columns} & {
        output.lower() for output in outputs
    }:
        raise ValueError(
            f"the table already has {sorted(conflicts)}; rename them, or pass a prefix"
        )


def to_comparable(field: StructField) -> str:
    """Make a column hashable and sortable by converting every map to a sorted array of entries."""
    return _maps_to_sorted_entries(name(field.name), field.dataType)


def _maps_to_sorted_entries(value: str, data_type: DataType) -> str:
    if isinstance(data_type, MapType):
        entry = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return f"sort_array({_maps_to_sorted_entries(f'map_entries({value})', ArrayType(entry))})"
    if isinstance(data_type, ArrayType):
        element = _maps_to_sorted_entries("_element", data_type.elementType)
        return (
            value
            if element == "_element"
            else f"transform({value}, _element -> {element})"
        )
    if isinstance(data_type, StructType):
        fields = {f"{value}.{name(field.name)}": field.dataType for field in data_type}
        converted = [_maps_to_sorted_entries(*field) for field in fields.items()]
        if converted != list(fields):
            return f"IF({value} IS NULL, NULL, struct({', '.join(converted)}))"
    return value
