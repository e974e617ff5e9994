"""Streaming source that reads a table in micro-batches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabsmith.sources.storage import (
    count_files,
    get_file_signature,
    is_file,
    read_json,
    write_json,
)
from tabsmith.sources.tables import read_table, table_path
from tabsmith.sources.versions import VersionedFolder

# Target number of micro-batches for a backlog. More are used if they would exceed the file limit.
NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# A single-file table is split so that each micro-batch can read several files in parallel.
_MAX_ROWS_PER_FILE = 250_000


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output_dir: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream the selected columns of a table using its declared schema.

    A directory is read in place, and files added later are picked up. A single file would yield
    only one micro-batch, so it is first staged, once, as multiple files under ``output_dir``.
    If that file later changes, new rows cannot be identified, so resuming raises ``RuntimeError``.
    """
    df = read_table(spark, data_dir, table_name).select(*columns)
    source_path = table_path(data_dir, table_name)
    if is_file(spark, source_path):
        source_path = _stage_landing_files(
            df, source_path, VersionedFolder(spark, f"{output_dir}/landing")
        )
    files_per_batch = min(
        math.ceil(max(count_files(spark, source_path), 1) / NUM_BATCHES),
        MAX_FILES_PER_BATCH,
    )
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return (
        reader.option("maxFileAge", "36500d").parquet(source_path).select(*df.columns)
    )


def _stage_landing_files(
    df: DataFrame, source_file: str, landing: VersionedFolder
) -> str:
    """Stage a single-file table as multiple files, if not yet staged, and return their directory."""
    spark = df.sparkSession
    signature = get_file_signature(spark, source_file)

    def write_landing_files(version_dir: str) -> None:
        rows_per_file = min(
            math.ceil(df.count() / (2 * NUM_BATCHES)), _MAX_ROWS_PER_FILE
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{version_dir}/rows"
        )
        write_json(spark, f"{version_dir}/source.json", signature)

    version_dir = landing.latest() or landing.commit(write_landing_files)
    if read_json(spark, f"{version_dir}/source.json") != signature:
        raise RuntimeError(
            f"{source_file} has changed since this stream started; use a new output folder,"
            " or make the table a folder to which files are added"
        )
    return f"{version_dir}/rows"
