"""Pack documents into training sequences with Harmonic bin packing (Lee and Lee, JACM 1985).

A chunk is in size class ``k`` if ``k`` chunks of its length fit in a sequence and ``k + 1`` do not.
A sequence holds exactly ``k`` chunks of class ``k``, so packing needs no search over lengths and no
coordination between workers. Documents are randomly assigned to buckets of a few megabytes (the
``hand`` column), and each bucket is packed independently. Chunks from sequences that remain open
are pooled into progressively fewer buckets and repacked. Only the final bucket's open sequences,
at most one per class regardless of corpus size, are merged using first-fit.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, shiftright

from tabsmith.functions import sql
from tabsmith.functions.draws import random_bits
from tabsmith.llm.corpus import (
    materialize_and_clean_shuffle,
    text_or_empty,
    nest_row_with_copy_index,
)
from tabsmith.llm.vocabulary import Vocabulary
from tabsmith.llm.workers import (
    SLICE_BYTES,
    ColumnBatch,
    split_batches_by_key,
    map_batches,
    slice_batches,
)
from tabsmith.operators.skew import get_parallelism
from tabsmith.operators.splitting import DEFAULT_SEED

# Each bucket holds enough text for about this many sequences.
_SEQUENCES_PER_BUCKET = 256
# Open sequences from this many buckets are pooled into one bucket for the next round.
_BUCKETS_PER_POOL = 16
_BYTES_PER_TOKEN = 4
# A sequence id stores its index in this many low bits, and its bucket id in the high bits.
_SEQUENCE_BITS = 32
_CHUNK_SCHEMA = """
    doc_id bigint, copy bigint, start bigint, doc_tokens bigint, ids binary,
    length bigint, sequence_id bigint, offset bigint, closed boolean"""


class Chunk(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    copy: int
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 4096,
    max_slack: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack into sequences of up to ``capacity`` tokens.

    Returns one row per chunk: ``doc_id, copy, start, doc_tokens, ids, length, sequence_id,
    offset``, with ``ids`` as little-endian 32-bit integers. See ``compute_chunk_lengths`` for
    ``max_slack``.

    A null or empty text yields only ``end_id``. Every row is packed, even with a null or duplicate
    ``doc_id``. Identical rows are numbered from 0 in ``copy`` and placed independently.
    """
    if capacity < 1 or not 0 <= max_slack <= 1:
        raise ValueError("capacity must be positive, and max_slack between 0 and 1")
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    [n_bytes] = texts.agg(F.sum(octet_length("text") + _BYTES_PER_TOKEN)).first()
    n_buckets = math.ceil(
        (n_bytes or 1) / (_SEQUENCES_PER_BUCKET * capacity * _BYTES_PER_TOKEN)
    )
    shuffle_key = random_bits(seed, "pack", "row", "copy").alias("draw")
    bucketed = _assign_buckets(
        nest_row_with_copy_index(texts).select("row.*", "copy", shuffle_key),
        0,
        n_buckets,
        "doc_id",
        "copy",
    )
    read_chunks = partial(
        _tokenize_into_chunks, vocabulary, end_id, capacity, max_slack
    )
    outputs, first_bucket = [], 0
    while n_buckets > 1:
        packed = materialize_and_clean_shuffle(
            map_batches(
                bucketed, partial(_pack_buckets, read_chunks, capacity), _CHUNK_SCHEMA
            )
        )
        outputs.append(packed.filter("closed"))
        previous_bucket = shiftright("sequence_id", _SEQUENCE_BITS)
        open_chunks = packed.filter("NOT closed").withColumn("draw", previous_bucket)
        first_bucket = first_bucket + n_buckets
        n_buckets = math.ceil(n_buckets / _BUCKETS_PER_POOL)
        bucketed = _assign_buckets(
            open_chunks, first_bucket, n_buckets, "sequence_id", "offset"
        )
        read_chunks = _deserialize_chunks
    outputs.append(
        map_batches(
            bucketed,
            partial(_pack_buckets, read_chunks, capacity, merge=True),
            _CHUNK_SCHEMA,
        )
    )
    return reduce(DataFrame.union, outputs).drop("closed")


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate the chunks from ``pack`` into ``sequence_id, doc_ids, offsets, n_tokens, ids``.

    ``offsets`` holds each chunk's start, for building attention masks. ``ids`` is padded to capacity.
    """
    padding = (
        f"repeat('{pad_id.to_bytes(4, 'little').hex()}', int({capacity} - n_tokens))"
    )
    sorted_chunks = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return (
        chunks.groupBy("sequence_id")
        .agg(*sql.aliased_columns(pieces=sorted_chunks, n_tokens="sum(length)"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "n_tokens",
            f"concat(aggregate(pieces.ids, X'', (a, b) -> concat(a, b)), unhex({padding})) AS ids",
        )
    )


def compute_chunk_lengths(
    length: int, capacity: int, max_slack: float
) -> Iterator[int]:
    """Yield the chunk lengths for a document of ``length`` tokens.

    A chunk of class ``k`` occupies a slot of ``capacity // k`` tokens. If the unused fraction would
    exceed ``max_slack``, a chunk that exactly fills a slot of the next class is split off, and the
    process repeats on the much shorter remainder. With ``max_slack=1``, only documents that exceed
    the capacity are split, at the cost of much more padding.
    """
    while length:
        size_class = capacity // length
        fits = size_class and length >= (1 - max_slack) * (capacity // size_class)
        chunk_length = length if fits else capacity // (size_class + 1)
        yield chunk_length
        length -= chunk_length


def harmonic_pack(
    chunks: Iterable[Chunk], capacity: int, merge: bool = True
) -> Iterator[list[Chunk]]:
    """Fill one open sequence per size class. With ``merge``, repack leftovers using first-fit."""
    open_sequences: dict[int, list[Chunk]] = defaultdict(list)
    for chunk in chunks:
        size_class = capacity // len(chunk.ids)
        open_sequences[size_class].append(chunk)
        if len(open_sequences[size_class]) == size_class:
            yield open_sequences.pop(size_class)
    if not merge:
        yield from open_sequences.values()
        return

    merged: list[list[Chunk]] = []
    free_capacity: list[int] = []
    for chunk in (
        chunk
        for size_class in sorted(open_sequences)
        for chunk in open_sequences[size_class]
    ):
        index = next(
            (i for i, free in enumerate(free_capacity) if free >= len(chunk.ids)),
            len(free_capacity),
        )
        if index == len(free_capacity):
            merged.append([])
            free_capacity.append(capacity)
        merged[index].append(chunk)
        free_capacity[index] -= len(chunk.ids)
    yield from merged


def _assign_buckets(
    df: DataFrame, first_bucket: int, n_buckets: int, *tiebreakers: str
) -> DataFrame:
    """Bucket rows by ``draw``, numbering from ``first_bucket``, and sort them deterministically."""
    return (
        df.withColumn("hand", (first_bucket + pmod("draw", lit(n_buckets))).cast("int"))
        .repartitionById(min(n_buckets, get_parallelism(df.sparkSession)), "hand")
        .sortWithinPartitions("hand", "draw", *tiebreakers)
    )


def _tokenize_into_chunks(
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    max_slack: float,
    hand: Iterable[pa.RecordBatch],
) -> Iterator[Chunk]:
    for batch in slice_batches(hand):
        documents = vocabulary.encoder.encode(batch["text"]).ended_with(end_id)
        for *key, ids in zip(
            batch["doc_id"].to_pylist(), batch["copy"].to_pylist(), documents
        ):
            ends = list(
                accumulate(compute_chunk_lengths(len(ids), capacity, max_slack))
            )
            for start, end in zip([0, *ends], ends):
                yield Chunk(*key, start, len(ids), ids[start:end])


def _deserialize_chunks(hand: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in hand:
        for *metadata, ids in zip(*(batch[name].to_pylist() for name in Chunk._fields)):
            yield Chunk(*metadata, np.frombuffer(ids, "<u4"))


def _pack_buckets(
    pieces_of: Callable[[Iterable[pa.RecordBatch]], Iterator[Chunk]],
    capacity: int,
    batches: Iterator[pa.RecordBatch],
    merge: bool = False,
) -> Iterator[ColumnBatch]:
    columns = [*Chunk._fields, "length", "sequence_id", "offset", "closed"]
    for bucket_id, keyed_batches in groupby(
        split_batches_by_key(batches, "hand"), itemgetter(0)
    ):
        rows = []
        packed = harmonic_pack(
            pieces_of(batch for _, batch in keyed_batches), capacity, merge
        )
        for index, sequence in enumerate(packed):
            if rows and index % math.ceil(SLICE_BYTES / capacity) == 0:
                yield dict(zip(columns, zip(*rows)))
                rows = []
            sequence_id = bucket_id << _SEQUENCE_BITS | index
            closed = merge or len(sequence) == capacity // len(sequence[0].ids)
            offsets = accumulate((len(chunk.ids) for chunk in sequence), initial=0)
            for (*metadata, ids), offset in zip(sequence, offsets):
                rows.append(
                    (*metadata, ids.tobytes(), len(ids), sequence_id, offset, closed)
                )
        yield dict(zip(columns, zip(*rows)))
