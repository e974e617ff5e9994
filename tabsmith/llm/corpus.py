"""Corpus table schemas and DataFrame helpers shared by the operators."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_count,
    row_number,
    struct,
    to_json,
)

from tabsmith.functions import sql
from tabsmith.operators.skew import with_copy_index
from tabsmith.sources.storage import materialize
from tabsmith.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_log = logging.getLogger(__name__)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def word_count(column: Column | str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("bigint")


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete its shuffle files.

    Spark otherwise keeps them until garbage collection, so they would accumulate on executor disks
    during a long job.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping key, rebalancing so AQE can split skewed keys.

    Skew handling needs both sides to come directly from a shuffle, which a final aggregate does not.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def has_unique_ids(docs: DataFrame) -> bool:
    """Return whether ``doc_id`` is unique and non-null. Only that column is read."""
    counts = docs.groupBy("doc_id").agg(count("*").alias("n"))
    return counts.filter("n > 1 OR doc_id IS NULL").count() == 0


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id`` and drop rows with a null id.

    Keeps the row whose text sorts first in code point order, nulls last. If ids are already unique
    (the common case), the input is returned unchanged to avoid shuffling the text.
    """
    if has_unique_ids(docs):
        return docs
    _log.warning("Some rows have no doc_id or share one; keeping one row per doc_id.")
    sort_keys = [col("text").asc_nulls_last(), to_json(struct("*"))]
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(*sort_keys))
    return unnest_row(
        nest_row(docs.filter("doc_id IS NOT NULL"), place=row_num).filter("place = 1")
    )


def nest_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``extra_columns``, avoiding name collisions."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return df.select(struct(*sql.names(df.columns)).alias("row"), *aliased)


def nest_row_with_copy_index(docs: DataFrame) -> DataFrame:
    """Nest all columns in ``row`` and add a zero-based ``copy`` index to distinguish duplicates."""
    if has_unique_ids(docs):
        return nest_row(docs, copy=lit(0).cast("bigint"))
    return with_copy_index(nest_row(docs), "copy")


def unnest_row(df: DataFrame, outputs: Sequence[str] = ()) -> DataFrame:
    """Flatten ``row`` and append ``outputs``. An output replaces any field with the same name."""
    fields = df.schema["row"].dataType.names
    appended = [name for name in outputs if name not in map(str.lower, fields)]
    projection = (
        name.lower() if name.lower() in outputs else f"row.{sql.name(name)}"
        for name in fields
    )
    return df.select(*projection, *appended)
