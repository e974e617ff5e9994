"""Uniform random shuffle into shards of exact sizes, based on Gustedt (SPAA 2003).

Rows move from source *blocks* to target *parts*, which are contiguous ranges of a shard. Under a
uniformly random permutation, the row counts from each block to each part follow a multivariate
hypergeometric distribution, so this small communication matrix is sampled first. Each block then
permutes its rows and distributes them according to the matrix, and each part permutes the rows it
receives.

These steps run on a 128-bit key per row, and the full rows are joined back afterwards. No step
sorts the whole table or a whole shard, and rows are processed only by built-in SQL functions.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, get, lit, pmod, row_number, xxhash64

from tabsmith.functions import sql
from tabsmith.functions.draws import random_bits
from tabsmith.llm.corpus import (
    materialize_and_clean_shuffle,
    unnest_row,
    nest_row_with_copy_index,
)
from tabsmith.operators.splitting import DEFAULT_SEED

# Two independent random values per row: its sort key within its block, and within its part.
_SHUFFLE_KEY = ["first_draw", "second_draw"]
# NumPy's sampler rejects populations of this size or larger.
_NUMPY_POPULATION = 10**9


def assign_shards(
    docs: DataFrame,
    shards: int,
    seed: int = DEFAULT_SEED,
    block_rows: int = 256,
    max_blocks: int = 1024,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the 0-based index within it. Shard sizes differ by at most 1.

    Every permutation is equally likely. Blocks and parts hold about ``block_rows`` rows until their
    number reaches ``max_blocks``, which bounds the matrix size; beyond that they grow.

    Every row is assigned, including rows with nulls. Duplicate texts and identical rows are
    assigned independently.
    """
    if min(shards, block_rows, max_blocks) < 1:
        raise ValueError("shards, block_rows and max_blocks must be positive")
    df = nest_row_with_copy_index(docs)
    identity_cols = expr(sql.to_comparable(df.schema["row"])), "copy"
    df = df.withColumns(
        {name: random_bits(seed, name, *identity_cols) for name in _SHUFFLE_KEY}
    )
    keys = materialize_and_clean_shuffle(df.select(*_SHUFFLE_KEY))

    n_rows = keys.count()
    n_blocks = min(max(math.ceil(n_rows / block_rows), 1), max_blocks)
    keys = keys.withColumn(
        "block", pmod(xxhash64(*_SHUFFLE_KEY), lit(n_blocks)).cast("int")
    )
    block_sizes = dict(keys.groupBy("block").count().collect())
    parts_per_shard = math.ceil(n_blocks / shards)
    part_sizes = [
        _even_sizes(size, parts_per_shard) for size in _even_sizes(n_rows, shards)
    ]
    matrix = sample_communication_matrix(
        [block_sizes.get(block, 0) for block in range(n_blocks)],
        np.concatenate(part_sizes),
        seed,
    )

    part_bounds = sql.array_literal(
        np.cumsum(matrix, axis=1).tolist(), "array<array<bigint>>"
    )
    part = sql.search_sorted(
        get(part_bounds, col("block")), matrix.shape[1], col("turn")
    )
    part_offsets = [
        start for sizes in part_sizes for start in accumulate(sizes[:-1], initial=0)
    ]
    part_offset = get(sql.array_literal(part_offsets, "array<bigint>"), col("part"))
    assignments = (
        keys.withColumn("turn", _index_in_group("block", *_SHUFFLE_KEY))
        .select(*_SHUFFLE_KEY, part.alias("part"))
        .withColumn(
            "slot", part_offset + _index_in_group("part", *reversed(_SHUFFLE_KEY))
        )
        .withColumn("shard", expr(f"int(part div {parts_per_shard})"))
    )
    return unnest_row(
        df.join(materialize_and_clean_shuffle(assignments.drop("part")), _SHUFFLE_KEY),
        ["shard", "slot"],
    )


def write_shards(sharded: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output to a new folder, partitioned as ``shard=<s>/stretch=<n>``.

    Each partition is one Parquet file with up to ``rows_per_file`` consecutive rows in slot order.
    """
    df = sharded.withColumn("stretch", expr(f"slot div {rows_per_file}"))
    partition_cols = "shard", "stretch"
    sorted_df = df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_df.write.partitionBy(*partition_cols).parquet(folder)


def sample_communication_matrix(
    block_sizes: Sequence[int], part_sizes: Sequence[int], seed: int
) -> np.ndarray:
    """Sample the number of rows each block sends to each part, given the block and part sizes."""
    rng = np.random.default_rng(seed)
    capacities = np.array(part_sizes, np.int64)
    matrix = np.zeros((len(block_sizes), len(capacities)), np.int64)
    for matrix_row, block_size in zip(matrix, block_sizes):
        matrix_row[:] = _sample_multivariate_hypergeometric(rng, capacities, block_size)
        capacities -= matrix_row
    return matrix


def sample_hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, n_draws: int
) -> int:
    """Sample the number of good items drawn without replacement from a population of any size.

    Uses inverse transform sampling over the values whose probability is not negligible in double
    precision.
    """
    if not n_good or not n_bad:
        return min(n_good, n_draws)
    mean = n_draws * n_good / (n_good + n_bad)
    half_width = 12 * math.sqrt(mean * n_bad / (n_good + n_bad)) + 50
    low = max(n_draws - n_bad, 0, int(mean - half_width))
    high = min(n_draws, n_good, int(mean + half_width))
    k = np.arange(low, high, dtype=float)
    ratios = (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
    log_weights = np.concatenate([[0], np.cumsum(np.log(ratios))])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _sample_multivariate_hypergeometric(
    rng: np.random.Generator, capacities: np.ndarray, n_draws: int
) -> np.ndarray:
    """Draw one multivariate sample, recursively halving populations too large for NumPy."""
    if len(capacities) == 1:
        return np.array([n_draws])
    if capacities.sum() < _NUMPY_POPULATION:
        return rng.multivariate_hypergeometric(capacities, n_draws)
    halves = np.array_split(capacities, 2)
    left_draws = sample_hypergeometric(
        rng, *(int(half.sum()) for half in halves), n_draws
    )
    splits = zip(halves, (left_draws, n_draws - left_draws))
    return np.concatenate(
        [_sample_multivariate_hypergeometric(rng, *split) for split in splits]
    )


def _even_sizes(total: int, n: int) -> list[int]:
    return [total // n + (index < total % n) for index in range(n)]


def _index_in_group(group_col: str, *order_cols: str) -> Column:
    """Return the 0-based row number within each group."""
    return row_number().over(Window.partitionBy(group_col).orderBy(*order_cols)) - 1
