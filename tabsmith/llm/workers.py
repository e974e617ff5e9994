"""Running NumPy code over Arrow batches on the executors, a few megabytes of text at a time."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib.resources import files
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabsmith.llm.corpus import unnest_row, nest_row
from tabsmith.llm.words import counts_to_offsets, run_lengths
from tabsmith.sources.storage import write_scratch_file

# Intermediate arrays take tens of bytes per byte of text, so this bounds a worker's memory.
SLICE_BYTES = 1 << 20

ColumnBatch = dict[str, object]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column name to list or array."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    _distribute_package(df.sparkSession)
    return df.mapInArrow(map_partition, spark_schema)


def with_computed_columns(
    docs: DataFrame,
    func: Callable[..., ColumnBatch],
    schema: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of ``inputs``; the first must be text.

    Only the input columns are serialized to Python; the others stay in the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in text_slices(columns[0])
        )
        batches = [
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    _distribute_package(docs.sparkSession)
    computed = arrow_udf(compute_batch, spark_schema)(*inputs)
    return unnest_row(
        nest_row(docs, computed=computed).select("row", "computed.*"),
        spark_schema.names,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch["text"], target_bytes))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of whole rows of about ``target_bytes``, counting a fixed per-row overhead."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    return run_slices((np.cumsum(row_sizes) - row_sizes) // target_bytes)


def run_slices(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    offsets = counts_to_offsets(run_lengths(keys)).tolist()
    return [slice(start, end) for start, end in pairwise(offsets) if end > start]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches sorted by the integer column ``key`` wherever its value changes."""
    for batch in batches:
        keys = batch[key].to_numpy()
        yield from ((int(keys[rows.start]), batch[rows]) for rows in run_slices(keys))


@cache
def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, so it only needs to be installed on the driver."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        directories = [("tabsmith", files("tabsmith"))]
        for path, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    name = f"tabsmith-{uuid.uuid4().hex}.zip"
    spark.sparkContext.addPyFile(write_scratch_file(spark, name, zip_buffer.getvalue()))
