"""Test helpers for reading tables without Spark and comparing rows."""

import math

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tabsmith.sources.tables import SCHEMAS, table_path


def read_pandas(data_dir, table_name) -> pd.DataFrame:
    return pq.read_table(table_path(data_dir, table_name)).to_pandas(
        date_as_object=False
    )


def filter_finite(values) -> np.ndarray:
    values = np.asarray(values, dtype=float)
    return values[np.isfinite(values)]


def run_sql(data_dir, query) -> tuple[list[str], list[tuple]]:
    """Run a query in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual, expected, rel=1e-9, margin=1e-9):
    """Assert that rows match in any order, within a float tolerance. Null and NaN are distinct."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, rel, margin
        ), f"{actual_row} != {expected_row}"


def assert_approx_quantile(value, values, probability, rel_error):
    """Assert that ``value`` is in ``values`` and within the allowed rank error of the quantile."""
    if len(values) == 0:
        assert value is None
        return
    min_rank = np.sum(values < value) + 1
    max_rank = np.sum(values <= value)
    rank_tolerance = rel_error * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= probability * len(values)
        <= max_rank + rank_tolerance
    )


def _row_sort_key(row):
    exact_fields = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_fields, [_format_rounded(value) for value in row]


def _format_rounded(value):
    if isinstance(value, list):
        return repr([_format_rounded(item) for item in value])
    return f"{round(value, 5) + 0.0}" if isinstance(value, float) else repr(value)


def _is_close(actual, expected, rel, margin):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, rel, margin) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=rel, abs_tol=margin)
    return actual == expected
