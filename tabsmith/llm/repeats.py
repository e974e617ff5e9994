"""Exact substring deduplication with a distributed suffix array, keeping the first occurrence.

A *window* is a substring of ``min_bytes`` bytes. Equal windows are adjacent in the suffix array,
but shuffling every suffix would move many times the size of the corpus. The array is therefore
partitioned into buckets by *anchor* (minimizer): the substring of a window with the smallest hash.
Equal windows have equal anchors, and consecutive windows usually share an anchor, so they can be
shuffled together as one *segment*.

1. Count the anchors. An anchor that occurs once has no duplicates, so its bucket is skipped.
2. Shuffle the remaining segments by bucket and sort each bucket's suffixes (``suffix_sort``). A
   suffix that ties with its predecessor is a duplicate. Hashes are only used for partitioning;
   equality is checked on the bytes.
3. Join the duplicate spans back to their documents and remove them.

Whole segments are deduplicated first, both before and after the shuffle, so only one copy of each
is suffix-sorted. A *hot* anchor (flagged ``crowded``) would still skew its bucket. Its segments are
partitioned by their own hash, and those left after deduplication are repartitioned by window hash.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr

from tabsmith.functions import sql
from tabsmith.llm.corpus import (
    join_aggregate,
    deduplicate_by_id,
    materialize_and_clean_shuffle,
    unnest_row,
    nest_row,
)
from tabsmith.llm.suffix_sort import sort_suffixes
from tabsmith.llm.words import (
    GOLDEN_GAMMA,
    Texts,
    counts_to_offsets,
    mix64,
    uint64_windows,
    group_indices,
    positions_in_group,
    run_lengths,
    segment_sums,
)
from tabsmith.llm.workers import (
    SLICE_BYTES,
    ColumnBatch,
    map_batches,
    slice_batches,
    with_computed_columns,
)

# An anchor with at least this many occurrences is treated as a hot key. Does not affect the result.
HOT_ANCHOR_THRESHOLD = 4096

# Number of windows hashed per batch, sized so that the arrays fit in the CPU cache.
_WINDOWS_PER_HASH_BATCH = 1 << 15
# Number of segments sorted per batch.
_SEGMENTS_PER_SORT_BATCH = 10_000
# A row with a segment is a candidate. A row with a null segment is a confirmed duplicate span.
_SEGMENT_SCHEMA = "bucket bigint, doc_id bigint, start int, length int, crowded boolean, segment binary"
_TEXT_BYTES_SQL = "binary(row.text)"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches never cross document
    boundaries, may overlap, and are evaluated against the original input. Adds ``removed``, the
    maximal removed spans as ascending ``(start, end)`` UTF-8 byte offsets, and ``kept_bytes``, all
    remaining bytes.

    Nothing is removed from null, empty or short texts. Rows are first deduplicated with
    ``corpus.deduplicate_by_id``.
    """
    df = _with_removed_spans(docs, min_bytes, crowd)
    df = with_computed_columns(
        df,
        _extract_retained_bytes,
        "kept_bytes binary",
        expr(_TEXT_BYTES_SQL),
        "removed",
    )
    return unnest_row(df, ["removed", "kept_bytes"])


def deduplicate_text(
    docs: DataFrame, min_bytes: int = 100, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Replace ``text`` with what ``remove_repeats`` retains, preserving nulls and other columns.

    If a removed span splits a multi-byte character, the rest of that character is dropped too.
    """
    df = _with_removed_spans(docs, min_bytes, crowd)
    df = with_computed_columns(
        df, _extract_retained_text, "text string", expr(_TEXT_BYTES_SQL), "removed"
    )
    return unnest_row(df, ["text"])


def _with_removed_spans(docs: DataFrame, min_bytes: int, crowd: int) -> DataFrame:
    """Return ``row, removed`` for every document."""
    if min_bytes < 8:
        raise ValueError("a passage must have at least 8 bytes")
    docs = deduplicate_by_id(docs)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    spans = materialize_and_clean_shuffle(
        _find_repeated_spans(texts, _Windows(min_bytes), crowd)
    )
    joined = nest_row(docs, doc_id=col("doc_id")).join(spans, "doc_id", "left")
    return joined.select("row", coalesce("removed", array()).alias("removed"))


def _find_repeated_spans(
    texts: DataFrame, windows: "_Windows", crowd: int
) -> DataFrame:
    """Return ``doc_id, removed`` for documents with at least one duplicate span."""
    candidates = texts.join(
        materialize_and_clean_shuffle(_find_shared_anchors(texts, windows, crowd)),
        "doc_id",
    )
    # Sort by id so that the first copy in a slice is the earliest and retries get the same slices.
    candidates = candidates.sortWithinPartitions("doc_id")
    segments = map_batches(
        candidates, partial(_extract_segments, windows), _SEGMENT_SCHEMA
    )
    # The first pass resolves everything except windows with hot anchors; the second resolves those.
    for _ in range(2):
        buckets = segments.repartition("bucket").sortWithinPartitions(
            "bucket", "doc_id", "start"
        )
        segments = map_batches(
            buckets, partial(_sort_buckets, windows), _SEGMENT_SCHEMA
        )

    window_spec = "PARTITION BY doc_id ORDER BY start, end ROWS"
    prev_max_end = (
        f"max(end) OVER ({window_spec} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        segments.selectExpr("doc_id", "start", "start + length AS end")
        .selectExpr("*", f"start > {prev_max_end} AS opens")
        .selectExpr(
            "*", f"count_if(opens) OVER ({window_spec} UNBOUNDED PRECEDING) AS run"
        )
        .groupBy("doc_id", "run")
        .agg(*sql.aliased_columns(start="min(start)", end="max(end)"))
        .groupBy("doc_id")
        .agg(
            *sql.aliased_columns(removed="sort_array(collect_list(struct(start, end)))")
        )
    )


def _find_shared_anchors(
    texts: DataFrame, windows: "_Windows", crowd: int
) -> DataFrame:
    """Return ``doc_id, shared, crowded``: each document's non-unique anchors and hot anchors."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in slice_batches(batches):
            for segments in windows.segments(batch):
                yield {"anchor": segments.bucket, "doc_id": segments.doc_id}

    anchors = map_batches(texts, extract_anchors, "anchor bigint, doc_id bigint")
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(*sql.aliased_columns(n="count(*)"))
        .filter("n > 1")
    )
    agg_exprs = sql.aliased_columns(
        shared="collect_set(anchor)",
        crowded=f"collect_set(IF(n >= {crowd}, anchor, NULL))",
    )
    return (
        join_aggregate(anchors, shared_anchors, "anchor")
        .groupBy("doc_id")
        .agg(*agg_exprs)
    )


@dataclass(frozen=True)
class _Segments:
    """A columnar batch of document segments. ``at`` holds their byte offsets into ``data``."""

    data: np.ndarray
    at: np.ndarray
    bucket: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    length: np.ndarray
    crowded: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Segments":
        texts = Texts.of(batch["segment"])
        names = "bucket", "doc_id", "start", "length"
        int_columns = (batch[name].to_numpy().astype(np.int64) for name in names)
        return cls(
            texts.data,
            texts.offsets[:-1],
            *int_columns,
            np.asarray(batch["crowded"], bool),
        )

    def __len__(self) -> int:
        return len(self.at)

    def __getitem__(self, index: np.ndarray | slice) -> "_Segments":
        data, *columns = vars(self).values()
        return _Segments(data, *(column[index] for column in columns))

    def changed(self, **columns: np.ndarray) -> "_Segments":
        return _Segments(**vars(self) | columns)

    def hashes(self) -> np.ndarray:
        return (
            Texts(self.data, self.at)
            .hashes(self.at, self.at + self.length)
            .view(np.int64)
        )

    def in_company(self) -> np.ndarray:
        """Return a mask of segments that share a bucket. Segments must be sorted by bucket."""
        sizes = run_lengths(self.bucket)
        return np.repeat(sizes > 1, sizes)

    def undecided(self) -> ColumnBatch:
        """Convert the segments to candidate rows that still need sorting."""
        data = self.data.tobytes()
        ends = self.at + self.length
        segments = [
            data[start:end] for start, end in zip(self.at.tolist(), ends.tolist())
        ]
        return vars(self) | {"segment": segments}

    def repeated(self) -> ColumnBatch:
        """Convert the segments to duplicate spans, merging adjacent or overlapping neighbours."""
        ordered = self[np.lexsort((self.start, self.doc_id))]
        doc_id = ordered.doc_id
        start = ordered.start
        end = ordered.start + ordered.length
        is_span_start = np.ones(len(self), bool)
        is_span_start[1:] = (doc_id[1:] != doc_id[:-1]) | (start[1:] > end[:-1])
        merged = ordered[is_span_start]
        length = np.maximum.reduceat(end, np.flatnonzero(is_span_start)) - merged.start
        null_segments = pa.nulls(len(merged), pa.binary())
        return vars(merged.changed(bucket=merged.doc_id, length=length)) | {
            "segment": null_segments
        }


@dataclass(frozen=True)
class _Windows:
    """Computes anchors for sliding windows of ``length`` bytes and groups windows into segments."""

    length: int

    @property
    def anchor_length(self) -> int:
        return max(8, self.length // 3)

    def segments(self, batch: pa.RecordBatch) -> Iterator[_Segments]:
        """Yield segments covering every window in a slice of texts, bucketed by anchor hash.

        Only the last text in a slice can be very long. It is processed in overlapping chunks.
        """
        texts = Texts.of(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        split_points = range(
            texts.offsets[-2] + SLICE_BYTES, len(texts.data), SLICE_BYTES
        )
        for low, high in pairwise([0, *split_points, len(texts.data)]):
            data = texts.data[low : high + self.length - 1]
            offsets = np.clip(texts.offsets - low, 0, len(data))
            positions, anchor = self._anchor_changes(Texts(data, offsets))
            row = np.searchsorted(offsets, positions, "right") - 1
            end = np.minimum(
                np.append(positions, len(data))[1:] + self.length - 1, offsets[row + 1]
            )
            start = low + positions - texts.offsets[row]
            is_hot = np.zeros(len(positions), bool)
            segments = _Segments(
                data, positions, anchor, doc_ids[row], start, end - positions, is_hot
            )
            yield segments[segments.length >= self.length]

    def split(self, segments: _Segments) -> _Segments:
        """Explode the segments into one segment per window."""
        counts = segments.length - self.length + 1
        exploded = segments[group_indices(counts)]
        offset = positions_in_group(counts)
        length = np.full(len(exploded), self.length)
        return exploded.changed(
            at=exploded.at + offset, start=exploded.start + offset, length=length
        )

    def _anchor_changes(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and anchors of windows that start a text or move to a new anchor."""
        is_text_start = np.zeros(len(texts.data) + 1, bool)
        is_text_start[texts.offsets] = True
        results = [np.zeros((2, 0), np.int64)]
        for batch_start in range(
            0, len(texts.data) - self.length + 1, _WINDOWS_PER_HASH_BATCH
        ):
            overlap_start = max(batch_start - 1, 0)
            hashes = self._hashes(
                texts.data[
                    overlap_start : batch_start
                    + _WINDOWS_PER_HASH_BATCH
                    + self.length
                    - 1
                ]
            )
            min_hashes = _widen_windows(
                hashes, 1, self.length - self.anchor_length + 1, np.minimum
            )
            is_boundary = is_text_start[
                overlap_start : overlap_start + len(min_hashes)
            ].copy()
            is_boundary[1:] |= (min_hashes[1:] != min_hashes[:-1]) | (
                hashes[: len(min_hashes) - 1] == min_hashes[:-1]
            )
            is_boundary[: batch_start - overlap_start] = False
            positions = np.flatnonzero(is_boundary)
            results.append(
                [positions + overlap_start, mix64(min_hashes[positions]).view(np.int64)]
            )
        return tuple(np.concatenate(results, axis=1))

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash every substring of ``anchor_length`` bytes."""

        def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (left ^ left >> np.uint64(29)) * GOLDEN_GAMMA + right

        return _widen_windows(
            uint64_windows(data)[:-7] * GOLDEN_GAMMA,
            8,
            self.anchor_length,
            combine_hashes,
        )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen a sliding-window aggregate from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _extract_segments(
    windows: _Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield segments with shared anchors, emitting copies within a slice as duplicate spans."""

    def has_anchor_in(segments: _Segments, anchor_lists: pa.Array) -> np.ndarray:
        return np.asarray(pc.is_in(segments.bucket, anchor_lists.flatten()))

    slices = slice_batches(batches, 2 * SLICE_BYTES)
    for batch, candidates in (
        (batch, candidates)
        for batch in slices
        for candidates in windows.segments(batch)
    ):
        candidates = candidates[has_anchor_in(candidates, batch["shared"])]
        candidates = candidates[np.argsort(candidates.bucket, kind="stable")]
        candidates = candidates.changed(
            crowded=has_anchor_in(candidates, batch["crowded"])
        )
        for offset in range(0, len(candidates), 4 * _SEGMENTS_PER_SORT_BATCH):
            chunk = candidates[offset : offset + 4 * _SEGMENTS_PER_SORT_BATCH]
            is_duplicate = _find_duplicate_segments(chunk)
            yield chunk[is_duplicate].repeated()
            chunk = chunk[~is_duplicate]
            chunk.bucket[chunk.crowded] = chunk[chunk.crowded].hashes()
            yield chunk.undecided()


def _sort_buckets(
    windows: _Windows, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Find duplicates among rows sorted by ``bucket, doc_id, start``.

    The last bucket of a batch may continue in the next, so its distinct segments are carried over.
    This buffer stays small, since an anchor with many segments would have been flagged as hot.
    """
    pending = []
    for batch in batches:
        yield dict(
            zip(batch.schema.names, batch.filter(batch["segment"].is_null()).columns)
        )
        batch = batch.filter(batch["segment"].is_valid())
        for offset in range(0, len(batch), _SEGMENTS_PER_SORT_BATCH):
            rows = pa.concat_batches(
                [*pending, batch[offset : offset + _SEGMENTS_PER_SORT_BATCH]]
            )
            segments = _Segments.of(rows)
            is_duplicate = _find_duplicate_segments(segments)
            in_last_bucket = segments.bucket == segments.bucket[-1]
            yield segments[is_duplicate].repeated()
            yield from _sort_windows(windows, segments[~is_duplicate & ~in_last_bucket])
            pending = [rows.filter(~is_duplicate & in_last_bucket)]
    for rows in pending:
        yield from _sort_windows(windows, _Segments.of(rows))


def _find_duplicate_segments(segments: _Segments) -> np.ndarray:
    """Return a mask of segments equal to an earlier one, sorting only each one's first suffix."""
    mask = segments.in_company()
    segments = segments[mask]
    width = segments.length.max(initial=8) + 4
    rows = sliding_window_view(np.pad(segments.data, (0, width)), width)[segments.at]
    rows *= sliding_window_view(np.repeat(np.uint8([1, 0]), width), width)[
        width - segments.length
    ]
    # Rows are zero-padded, so append the length to distinguish padding from trailing zero bytes.
    rows[:, -4:] = segments.length.astype(">u4").view(np.uint8).reshape(-1, 4)
    starts = np.arange(len(rows)) * width
    sizes = run_lengths(segments.bucket)
    mask[np.flatnonzero(mask)] = sort_suffixes(
        rows.ravel(), starts, width, sizes
    ).repeats
    return mask


def _sort_windows(windows: _Windows, segments: _Segments) -> Iterator[ColumnBatch]:
    """Suffix-sort complete buckets, and emit hot anchors' windows separately for the next pass."""
    hot_segments = segments[segments.crowded]
    for offset in range(0, len(hot_segments), _SEGMENTS_PER_SORT_BATCH // 8):
        exploded = windows.split(
            hot_segments[offset : offset + _SEGMENTS_PER_SORT_BATCH // 8]
        )
        yield exploded.changed(
            bucket=exploded.hashes(), crowded=~exploded.crowded
        ).undecided()

    segments = segments[~segments.crowded]
    # Windows within one segment cannot be equal, since each has the anchor at a different offset.
    segments = segments[segments.in_company()]
    counts = segments.length - windows.length + 1
    starts = positions_in_group(counts, segments.at)
    bucket_sizes = segment_sums(counts, counts_to_offsets(run_lengths(segments.bucket)))
    is_duplicate = sort_suffixes(
        segments.data, starts, windows.length, bucket_sizes
    ).repeats
    runs = Texts(is_duplicate, counts_to_offsets(counts)).runs(is_duplicate)
    matches = segments[group_indices(runs.counts)]
    start = matches.start + starts[runs.starts] - matches.at
    yield matches.changed(
        start=start, length=runs.ends - runs.starts + windows.length - 1
    ).repeated()


def _iter_retained_chunks(texts: pa.Array, removed: pa.Array) -> Iterator[list[bytes]]:
    for text, spans in zip(texts.fill_null(b"").to_pylist(), removed.to_pylist()):
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def _extract_retained_bytes(texts: pa.Array, removed: pa.Array) -> ColumnBatch:
    return {
        "kept_bytes": [
            b"".join(chunks) for chunks in _iter_retained_chunks(texts, removed)
        ]
    }


def _extract_retained_text(texts: pa.Array, removed: pa.Array) -> ColumnBatch:
    decode = partial(bytes.decode, errors="ignore")
    retained_texts = [
        "".join(map(decode, chunks)) for chunks in _iter_retained_chunks(texts, removed)
    ]
    return {
        "text": pa.array(retained_texts, pa.string(), mask=np.asarray(texts.is_null()))
    }
