"""Streaming sinks that write to a table with exactly-once semantics.

Spark's checkpoint tracks the input of each micro-batch, and table writes are idempotent per batch
ID. A run interrupted at any point therefore resumes without losing or duplicating rows. Each
function processes all available input and returns the table contents.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabsmith.sources.storage import cached, create_small_dataframe
from tabsmith.sources.versions import Table

Transform = Callable[[DataFrame], DataFrame]

_CORES_PER_STATE_STORE = 4
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SESSION_SETTINGS_LOCK = threading.Lock()


def upsert_groups(
    aggregated_df: DataFrame, key: Sequence[str], output_dir: str
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregation after each micro-batch.

    There is no watermark, so late data always updates its group. The state holds one row per
    group, which suits low-cardinality keys such as dates.
    """
    table = Table(aggregated_df.sparkSession, f"{output_dir}/table")
    # Use few state partitions: rows are pre-aggregated before they reach the state store, and each
    # store writes files in every micro-batch.
    num_partitions = max(
        2,
        aggregated_df.sparkSession.sparkContext.defaultParallelism
        // _CORES_PER_STATE_STORE,
    )
    with _override_state_settings(
        aggregated_df.sparkSession, {_SHUFFLE_PARTITIONS_KEY: num_partitions}
    ):
        query = _start_query(
            aggregated_df, "update", partial(table.upsert, key=key), output_dir
        )
    return _await_result(query, table, aggregated_df)


def append_rows(
    stream_df: DataFrame, transform: Transform, output_dir: str
) -> DataFrame:
    """Apply ``transform`` to each micro-batch as a static DataFrame and append the result."""
    table = Table(stream_df.sparkSession, f"{output_dir}/table")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(transform(batch_df), batch_id)

    return _await_result(
        _start_query(stream_df, "append", write_batch, output_dir),
        table,
        stream_df,
        transform,
    )


def append_deduplicated(
    stream_df: DataFrame, transform: Transform, key: str, output_dir: str
) -> DataFrame:
    """Like ``append_rows``, but keep only the first row received for each non-null key.

    Keys are stored on disk in Spark's RocksDB state store with no watermark, so duplicates are
    dropped however late they arrive. Each micro-batch looks up only its own keys and checkpoints
    the new ones, so its cost does not grow with history. Deduplication runs before ``transform``.
    """
    spark = stream_df.sparkSession
    table = Table(spark, f"{output_dir}/table")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.append(transform(batch_df), batch_id)

    with _override_state_settings(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: spark.sparkContext.defaultParallelism,
            **_ROCKSDB_STATE_SETTINGS,
        },
    ):
        query = _start_query(
            stream_df.dropDuplicates([key]), "append", write_batch, output_dir
        )
    return _await_result(query, table, stream_df, transform)


def _start_query(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
) -> StreamingQuery:
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def _await_result(
    query: StreamingQuery,
    table: Table,
    stream_df: DataFrame,
    transform: Transform | None = None,
) -> DataFrame:
    """Wait for the query and read its table, which is empty if no input has ever arrived."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if table.commits():
        return table.read()
    empty_df = create_small_dataframe(stream_df.sparkSession, [], stream_df.schema)
    return transform(empty_df) if transform else empty_df


@contextmanager
def _override_state_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings for a query started inside the block.

    A streaming query reads these settings from the session once, at startup.
    """
    with _SESSION_SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
