"""Bottom-k sketches of word shingles (Broder 1997; Beyer et al. 2007), using only SQL functions.

A sketch holds the ``k`` smallest distinct 64-bit hashes of a text's shingles in an ascending
``array<bigint>``. Sketches are mergeable: their ``k`` smallest hashes form the sketch of the union,
so the chunks of a long text or the documents of a source can be sketched separately. A set of fewer
than ``k`` shingles is stored in full, and estimates between such sets are exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    conv,
    dense_rank,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tabsmith.functions import sql
from tabsmith.llm.corpus import WORD_PATTERN, text_or_empty, unnest_row


@dataclass(frozen=True)
class BottomK:
    """Build and compare size-``k`` sketches over shingles of ``shingle_words`` words.

    Words are matched exactly, ignoring the whitespace between them. A text with fewer words forms a
    single shingle. Null or blank text gives an empty sketch. ``part_shingles`` is the number of
    shingles hashed and sorted per chunk and does not affect the result.
    """

    k: int = 128
    shingle_words: int = 5
    part_shingles: int = 2048

    def __post_init__(self) -> None:
        if self.k < 2 or min(self.shingle_words, self.part_shingles) < 1:
            raise ValueError("k must be at least 2, and the other sizes positive")

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add ``sketch``, its hex-encoded ``fingerprint`` and the estimated ``n_shingles``."""
        derived = {
            "fingerprint": to_fingerprint("sketch"),
            "n_shingles": self.distinct_count("sketch"),
        }
        return docs.withColumn("sketch", self.sketch("text")).withColumns(derived)

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text by merging it chunk by chunk."""

        def sketch_words(words: Column) -> Column:
            last_start = greatest(size(words) - self.shingle_words + 1, lit(1))

            def hash_shingle(start: Column) -> Column:
                return xxhash64(F.slice(words, start, self.shingle_words))

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                starts = sequence(
                    chunk_start, least(chunk_start + self.part_shingles - 1, last_start)
                )
                return self.merge(acc, transform(starts, hash_shingle))

            chunk_starts = sequence(lit(1), last_start, lit(self.part_shingles))
            merged = aggregate(chunk_starts, _empty_sketch(), merge_chunk)
            return when(size(words) > 0, merged).otherwise(_empty_sketch())

        return _bind_once(
            regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0), sketch_words
        )

    def merge(self, a: Column | str, b: Column | str) -> Column:
        """Merge two sketches into the sketch of their union."""
        return F.slice(sort_array(array_union(a, b)), 1, self.k)

    def merge_by(
        self, df: DataFrame, by: Sequence[str], column: str = "sketch"
    ) -> DataFrame:
        """Return the ``by`` columns and merged ``sketch`` for each group. Null keys form a group.

        Each task shuffles only its ``k`` smallest hashes per group, regardless of group size.
        """
        keys = struct(*sql.names(by)).alias("row")
        rank = dense_rank().over(
            Window.partitionBy("row").orderBy(asc_nulls_last("hash"))
        )
        merged = (
            df.select(keys, explode_outer(sql.name(column)).alias("hash"))
            .withColumn("rank", rank)
            .filter(col("rank") <= self.k)
            .groupBy("row")
            .agg(sort_array(collect_set("hash")).alias("sketch"))
        )
        return unnest_row(merged, ["sketch"])

    def distinct_count(self, sketch: Column | str) -> Column:
        """Estimate the distinct shingle count (unbiased, with relative error ``(k-2)**-0.5``)."""
        sample_fraction = (self._horizon(sketch).cast("double") + 2.0**63 + 1) / 2.0**64
        return when(size(sketch) < self.k, size(sketch)).otherwise(
            (self.k - 1) / sample_fraction
        )

    def resemblance(self, a: Column | str, b: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""
        intersection_size, size_a, size_b = self._overlap(a, b)
        return _bind_once(
            intersection_size,
            lambda n: coalesce(try_divide(n, size_a + size_b - n), lit(1.0)),
        )

    def containment(self, a: Column | str, b: Column | str) -> Column:
        """Estimate the fraction of ``a``'s shingles that are also in ``b``; 1 if ``a`` is empty.

        Returns null if ``b`` is so much larger that all of ``a``'s hashes exceed its threshold.
        """
        intersection_size, size_a, _ = self._overlap(a, b)
        return when(size(a) == 0, 1.0).otherwise(try_divide(intersection_size, size_a))

    def _overlap(
        self, a: Column | str, b: Column | str
    ) -> tuple[Column, Column, Column]:
        """Count hashes in the intersection and in each sketch, up to the lower hash threshold."""
        threshold = least(self._horizon(a), self._horizon(b))
        size_a, size_b = (
            size(F.filter(sketch, lambda h: h <= threshold)) for sketch in (a, b)
        )
        return size(array_intersect(a, b)), size_a, size_b

    def _horizon(self, sketch: Column | str) -> Column:
        return coalesce(get(sketch, self.k - 1), lit(2**63 - 1))


def to_fingerprint(sketch: Column | str) -> Column:
    """Encode a sketch as 16 hex digits per hash. Identical texts have identical fingerprints."""
    return array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), "")


def from_fingerprint(fingerprint: Column | str) -> Column:
    """Decode a sketch encoded by ``to_fingerprint``."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda h: conv(h, 16, -10).cast("bigint"))


def _empty_sketch() -> Column:
    return array_repeat(lit(0).cast("bigint"), 0)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so lambdas don't recompute it per element."""
    return get(transform(array(value), func), 0)
