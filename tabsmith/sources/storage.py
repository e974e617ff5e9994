"""Utilities for intermediate results and small JSON files on the cluster's shared storage."""

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabsmith.functions import sql


def get_shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path of this library's under ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it then gets a temporary folder until it ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _get_local_temp_dir(spark)
    return "/".join([root.rstrip("/"), "tabsmith", *parts])


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is shared by all executors and deleted on application exit."""
    scratch_dir = get_shared_dir(spark, "scratch", uuid.uuid4().hex)
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch Parquet table, deleted on application exit, and read it back.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size
    statistics. Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = df.sparkSession
    table_dir = f"{create_scratch_dir(spark)}/table"
    df.write.parquet(table_dir, partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(df.schema).parquet(table_dir)
    return (
        materialized_df.select(*sql.names(df.columns))
        if partition_by
        else materialized_df
    )


def write_scratch_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file that is deleted on application exit, and return its path."""
    path = f"{create_scratch_dir(spark)}/{name}"
    _write_file(spark, path, content)
    return path


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Does nothing if it is already persisted."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small number of rows on the driver.

    The row count should be bounded by a schema or a model and never grow with the data. Using Arrow
    embeds the rows in the query plan, so reading them does not start a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_json(spark: SparkSession, path: str, data: Any) -> None:
    """Write a new JSON file to any file system that Spark can access."""
    _write_file(spark, path, json.dumps(data).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_json``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def ensure_dir(spark: SparkSession, directory: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_file_signature(spark: SparkSession, path: str) -> list[int]:
    """Return a file's size and modification time, for change detection."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return [status.getLen(), status.getModificationTime()]


def count_files(spark: SparkSession, directory: str) -> int:
    """Count the files in a directory recursively, excluding the top-level ``_SUCCESS`` marker."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    has_success_marker = fs.exists(hadoop_path.suffix("/_SUCCESS"))
    return fs.getContentSummary(hadoop_path).getFileCount() - has_success_marker


@cache
def _get_local_temp_dir(spark: SparkSession) -> str:
    temp_dir = f"file:{tempfile.mkdtemp(prefix='tabsmith-')}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def _write_file(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
