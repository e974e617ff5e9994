"""Hot key detection and salted joins for handling data skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import AtomicType

from tabsmith.functions import sql

# Keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS = 20_000
# Sampling this fraction estimates a hot key's row count to within a few percent.
_SAMPLE_FRACTION = 0.02
# Salts are hash-partitioned, so many are needed per task to balance the load.
_MIN_SALTS = 512
# Number of duplicates of one row that a single task indexes.
DUPLICATES_PER_TASK = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed keys that would each fill more than half a shuffle partition."""

    columns: Sequence[str]
    hashes: Sequence[int]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def predicate(self) -> str:
        """SQL predicate that is true for rows with a hot key and false otherwise."""
        return (
            f"{_key_hash(self.columns)} IN ({', '.join(f'{h}L' for h in self.hashes)})"
        )


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks per stage."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Detect hot keys, including null keys, by sampling the key columns in a single scan.

    The estimate only affects partitioning, never query results. At most ``2 * get_parallelism``
    keys can reach the threshold, which bounds the data collected to the driver.
    """
    key_counts_df = (
        df.selectExpr(f"{_key_hash(columns)} AS key")
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .agg(*sql.aliased_columns(n="count(*)"))
    )
    half_partition_size = f"sum(n) / {2 * get_parallelism(df.sparkSession)}"
    threshold_df = key_counts_df.selectExpr(
        f"greatest({half_partition_size}, {MIN_HOT_ROWS * _SAMPLE_FRACTION})"
    )
    hot_keys_df = key_counts_df.filter(col("n") >= threshold_df.scalar())
    return HotKeys(columns, sorted(key for key, _ in hot_keys_df.collect()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, which must have one row per join key.

    Spark broadcasts the lookup table if it is small enough. Otherwise it uses a shuffle join, in
    which hot keys are salted and only their few lookup rows are replicated across all salts.
    """
    equality_op = "<=>" if match_nulls else "="
    join_keys = {f"_key_{index}": sql.name(column) for index, column in enumerate(on)}
    conditions = [
        f"{column} {equality_op} {alias}" for alias, column in join_keys.items()
    ]

    if not fits_broadcast(lookup_df) and (hot_keys := find_hot_keys(rows, on)):
        n_salts = max(4 * get_parallelism(rows.sparkSession), _MIN_SALTS)
        row_salt = (
            f"IF({hot_keys.predicate}, pmod({_salt_hash(rows, on)}, {n_salts}), 0)"
        )
        lookup_salts = (
            f"explode(sequence(0, IF({hot_keys.predicate}, {n_salts - 1}, 0)))"
        )
        rows = rows.selectExpr("*", f"{row_salt} AS _row_salt")
        lookup_df = lookup_df.selectExpr("*", f"{lookup_salts} AS _table_salt")
        conditions.append("_row_salt = _table_salt")

    lookup_df = lookup_df.withColumnsRenamed(dict(zip(on, join_keys)))
    joined_df = rows.join(lookup_df, expr(" AND ".join(conditions)), "left")
    return joined_df.drop(*join_keys, "_row_salt", "_table_salt")


def with_copy_index(df: DataFrame, output: str) -> DataFrame:
    """Add a zero-based index to duplicate rows so they can be distributed independently.

    Duplicates are aggregated to a count and then exploded again, so no single task has to receive
    them all. Heavily duplicated rows are exploded in chunks across multiple tasks.
    """
    counts_df = df.groupBy(*sql.names(df.columns)).agg(
        *sql.aliased_columns(_last="count(*) - 1")
    )
    first_chunk_df = counts_df.selectExpr("*", "0L AS _first")
    remaining_chunks_df = (
        counts_df.filter(f"_last >= {DUPLICATES_PER_TASK}")
        .selectExpr(
            "*",
            f"explode(sequence({DUPLICATES_PER_TASK}L, _last, {DUPLICATES_PER_TASK})) _first",
        )
        .repartition(get_parallelism(df.sparkSession))
    )
    copy_indices = f"sequence(_first, least(_first + {DUPLICATES_PER_TASK - 1}, _last))"
    return first_chunk_df.union(remaining_chunks_df).selectExpr(
        "* EXCEPT (_first, _last)", f"explode({copy_indices}) AS {sql.name(output)}"
    )


def _salt_hash(rows: DataFrame, on: Sequence[str]) -> str:
    """Return SQL for a hash that varies within a key but, unlike ``rand()``, ignores row order.

    One non-key column distinguishes most rows, and the input partition ID spreads out duplicates.
    """
    atomic_columns = [
        f.name
        for f in rows.schema
        if f.name not in on and isinstance(f.dataType, AtomicType)
    ]
    return f"xxhash64({', '.join(['spark_partition_id()', *sql.names(atomic_columns[:1])])})"


def _key_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(sql.names(columns))})"
