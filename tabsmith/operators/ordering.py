"""Exact running totals, ranks and row numbers that never sort a whole group in one task.

Values are partitioned into ranges of about equal size. Each range is sorted independently, and the
total of the preceding ranges is added as an offset. The boundaries come from a quantile sketch, but
they only affect load balancing: any boundaries give the same result.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    kll_sketch_get_quantile_double,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from tabsmith.functions import sql
from tabsmith.operators.reshape import stack
from tabsmith.operators.skew import get_parallelism
from tabsmith.sources.storage import materialize

# Many small ranges balance task load. The maximum is about the largest KLL sketch's resolution.
_MIN_RANGES = 256
_MAX_RANGES = 16_000
# Above this count, sketches are merged in two stages.
_SKETCHES_PER_TASK = 256
# monotonically_increasing_id() stores the partition ID above this many row number bits.
_ROW_BITS = 33

# Maps a record batch to two (rows, columns) matrices: the values and their cell IDs.
_LocateFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return evenly spaced quantiles of a finite double column. Frequent values repeat."""
    return _column_range_boundaries(
        df.selectExpr("0 AS _position", f"{sql.name(column)} AS _value"), 1
    )[0]


def _column_range_boundaries(values: DataFrame, n_columns: int) -> list[list[float]]:
    """Compute ``range_boundaries`` for each stacked column."""
    parallelism = get_parallelism(values.sparkSession)
    n_ranges = min(max(4 * parallelism // n_columns, _MIN_RANGES), _MAX_RANGES)
    sketch_size = 4 * n_ranges
    sketch_aggs = sql.aliased_columns(
        sketch=f"kll_sketch_agg_double(_value, {sketch_size})"
    )
    df = values.coalesce(4 * parallelism)
    if 4 * parallelism > _SKETCHES_PER_TASK:
        merge_group = f"spark_partition_id() div {_SKETCHES_PER_TASK} AS _neighbours"
        df = (
            df.selectExpr("*", merge_group)
            .groupBy("_position", "_neighbours")
            .agg(*sketch_aggs)
        )
        sketch_aggs = sql.aliased_columns(
            sketch=f"kll_merge_agg_double(sketch, {sketch_size})"
        )
    probabilities = sql.array_literal(
        [index / n_ranges for index in range(1, n_ranges)], "array<double>"
    )
    quantiles = kll_sketch_get_quantile_double("sketch", probabilities)
    boundaries = dict(
        df.groupBy("_position")
        .agg(*sketch_aggs)
        .select("_position", quantiles)
        .collect()
    )
    return [boundaries.get(position, [0.0]) for position in range(n_columns)]


def with_range_id(df: DataFrame, column: str, boundaries: Iterable[float]) -> DataFrame:
    """Add ``_range``, the number of distinct boundaries at or below the value, by binary search."""
    # Adding zero normalizes -0.0 to 0.0, which the search would otherwise treat as different.
    splits = sorted({-math.inf, *(boundary + 0.0 for boundary in boundaries), math.inf})
    normalized = df.selectExpr("*", f"{sql.name(column)} + 0D AS _searched")
    bucketed = Bucketizer(
        splits=splits, inputCol="_searched", outputCol="_found"
    ).transform(normalized)
    # If _range were nullable, a join on it would repeat the search in a pushed-down null filter.
    return bucketed.selectExpr(
        *sql.names(df.columns), "coalesce(int(_found), 0) AS _range"
    )


def running_totals(
    df: DataFrame,
    column: str,
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Return running totals, with one row per group and distinct value of a finite double column.

    ``aggregates`` maps names to SQL aggregates. Each produces three columns: ``<name>`` for the
    value itself, ``<name>_through`` for the group's values up to and including it, and
    ``<name>_total`` for the whole group. Equal values are pre-aggregated before any shuffle.
    """
    group_cols = sql.names(by)
    value_col = sql.name(column)
    direction = "DESC" if descending else "ASC"
    distinct = df.groupBy(*group_cols, value_col).agg(
        *sql.aliased_columns(**aggregates)
    )
    distinct = with_range_id(distinct, column, range_boundaries(df, column))
    # The offsets window has only one row per range, but a constant partition key makes Spark warn.
    group_key = sql.group_key(by) if by else "_range >= 0"
    distinct = distinct.selectExpr("*", f"{group_key} AS _peers")

    offset_window = f"OVER (PARTITION BY _peers ORDER BY _range {direction} ROWS UNBOUNDED PRECEDING)"
    # Arrays keep the optimizer from pruning aggregates on this side of the join only, which would
    # stop the two sides from sharing their scan and first shuffle.
    offsets = (
        distinct.groupBy("_range", "_peers")
        .agg(*sql.aliased_columns(**{name: f"sum({name})" for name in aggregates}))
        .selectExpr(
            "_range",
            "_peers",
            sql.array(f"sum({name}) {offset_window} - {name}" for name in aggregates)
            + " AS _offsets",
            sql.array(f"sum({name}) OVER (PARTITION BY _peers)" for name in aggregates)
            + " AS _totals",
        )
    )
    range_window = f"PARTITION BY _range, _peers ORDER BY {value_col} {direction} ROWS UNBOUNDED PRECEDING"
    return (
        distinct.selectExpr(
            "*",
            *(f"sum({name}) OVER ({range_window}) AS _{name}" for name in aggregates),
        )
        .join(offsets, ["_range", "_peers"], "left")
        .selectExpr(
            *group_cols,
            value_col,
            *aggregates,
            *(
                f"_offsets[{i}] + _{name} AS {name}_through"
                for i, name in enumerate(aggregates)
            ),
            *(f"_totals[{i}] AS {name}_total" for i, name in enumerate(aggregates)),
        )
    )


def centred_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace finite columns with their ranks minus the mean rank; ties get their average rank.

    Values are bucketed into cells: one per boundary and one per interval between boundaries. A cell
    with a single distinct value is ranked from counts alone, which covers all frequent values and
    low-cardinality columns. Only the remaining values are sorted, while one record per row carries
    the base ranks.
    """
    value_exprs = [f"{sql.as_double(column)} + 0D" for column in columns]
    cell_edges = [
        np.unique(
            [(boundary, math.nextafter(boundary, math.inf)) for boundary in boundaries]
        )
        for boundaries in _column_range_boundaries(stack(df, value_exprs), len(columns))
    ]
    cells_per_column = max(map(len, cell_edges)) + 1

    # Spark would run this search interpreted for every value; NumPy vectorizes it per column.
    def locate_cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        values = np.stack(
            [np.asarray(column) for column in batch.columns[: len(cell_edges)]]
        )
        cells = [
            i * cells_per_column + edges.searchsorted(values[i], "right")
            for i, edges in enumerate(cell_edges)
        ]
        return values.T, np.transpose(cells)

    rows = df.selectExpr(
        *(f"{expr} AS _x{position}" for position, expr in enumerate(value_exprs))
    )
    base_ranks, mixed = _cell_ranks(rows, locate_cells, cells_per_column)
    # Sort first so that row IDs are deterministic across task retries.
    sorted_rows = rows.sortWithinPartitions(xxhash64(*rows.columns))
    rows_with_id = sorted_rows.withColumn("_row", monotonically_increasing_id())
    cell_window = "PARTITION BY _cell ORDER BY _value"
    ranked = _build_rank_records(
        rows_with_id, locate_cells, base_ranks, mixed
    ).selectExpr(
        "*",
        f"(rank() OVER ({cell_window}) + count(*) OVER ({cell_window})) / 2 AS _rank",
    )
    rank_aggs = {
        column: f"sum(IF(_position = {position}, _rank, _bases[{position}]))"
        for position, column in enumerate(columns)
    }
    # A task holds about one rank per row, so partial aggregation would only enlarge this shuffle.
    return (
        ranked.repartition("_row")
        .groupBy("_row")
        .agg(*sql.aliased_columns(**rank_aggs))
        .drop("_row")
    )


def _cell_ranks(
    rows: DataFrame, locate_cells: _LocateFn, cells_per_column: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return arrays of each cell's base rank and whether it is mixed (has multiple distinct values).

    A mixed cell's base is the centred rank just below it. For any other cell, it is the centred
    rank shared by all its values.
    """
    n_cells = len(rows.columns) * cells_per_column

    def compute_cell_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n = np.zeros(n_cells, np.int64)
        mins = np.full(n_cells, math.inf)
        maxs = np.full(n_cells, -math.inf)
        for batch in batches:
            values, cells = map(np.ravel, locate_cells(batch))
            n += np.bincount(cells, minlength=n_cells)
            np.minimum.at(mins, cells, values)
            np.maximum.at(maxs, cells, values)
        partial_stats = pa.record_batch(
            {"cell": np.arange(n_cells), "n": n, "low": mins, "high": maxs}
        )
        yield partial_stats.filter(n > 0)

    cell_stats = (
        rows.mapInArrow(
            compute_cell_stats, "cell bigint, n bigint, low double, high double"
        )
        .groupBy("cell")
        .agg(*sql.aliased_columns(n="sum(n)", mixed="min(low) < max(high)"))
        .toArrow()
    )
    counts = np.zeros((len(rows.columns), cells_per_column))
    mixed = np.zeros(n_cells, bool)
    cell_ids = cell_stats["cell"].to_numpy()
    counts.flat[cell_ids], mixed[cell_ids] = (
        cell_stats["n"].to_numpy(),
        cell_stats["mixed"].to_numpy(),
    )
    rank_offsets = counts.cumsum(axis=1) - counts - (counts[0].sum() + 1) / 2
    return rank_offsets.ravel() + np.where(mixed, 0, (counts.ravel() + 1) / 2), mixed


def _build_rank_records(
    rows_with_id: DataFrame,
    locate_cells: _LocateFn,
    base_ranks: np.ndarray,
    mixed: np.ndarray,
) -> DataFrame:
    """Emit one record per value in a mixed cell, and one per row with its base ranks in ``_bases``.

    Each per-row record gets a unique cell ID, so it passes through the sort without affecting ranks.
    """
    schema = StructType.fromDDL(
        "_row bigint, _position bigint, _cell bigint, _value double, _bases array<double>"
    )

    def emit_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (values, cells), row_ids = locate_cells(batch), batch["_row"].to_numpy()
            row_indices, positions = mixed_indices = np.nonzero(mixed[cells])
            null_bases = pa.nulls(len(row_indices), pa.list_(pa.float64()))
            value_arrays = [
                row_ids[row_indices],
                positions,
                cells[mixed_indices],
                values[mixed_indices],
                null_bases,
            ]
            yield pa.record_batch(value_arrays, schema.names)

            list_offsets = np.arange(0, cells.size + 1, cells.shape[1], np.int32)
            row_bases = pa.ListArray.from_arrays(
                list_offsets, base_ranks[cells].ravel()
            )
            row_arrays = [
                row_ids,
                np.full(len(row_ids), -1),
                -1 - row_ids,
                np.zeros(len(row_ids)),
                row_bases,
            ]
            yield pa.record_batch(row_arrays, schema.names)

    return rows_with_id.mapInArrow(emit_records, schema)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output: str
) -> DataFrame:
    """Add a zero-based global row number using a distributed sort. The order must have no ties."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_id, {_ROW_BITS}))"
    row_counts = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offset_expr = sql.array(f"{offset}L" for offset in offsets) + f"[{partition_id}]"
    return sorted_df.withColumn(
        output, F.expr(f"{offset_expr} + _id % {1 << _ROW_BITS}")
    ).drop("_id")
