"""Vectorized word splitting, hashing and dictionary encoding over UTF-8 byte buffers."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer, and the golden ratio as an odd 64-bit fraction.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Mask n keeps the first n bytes of a little-endian uint64.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges grouped by text. Text ``i`` has the spans ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def ascii_lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | is_upper.view(np.uint8) << 5, self.offsets)

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues[:-1])
        ends = np.flatnonzero(mask & ~continues[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, which can be of any length."""
        lengths = ends - starts
        n_blocks = (lengths + 7) // 8
        block_idx = positions_in_group(n_blocks)
        offsets = np.repeat(starts, n_blocks) + 8 * block_idx
        blocks = (
            uint64_windows(self.data)[offsets]
            & PREFIX_BYTE_MASKS[np.minimum(np.repeat(ends, n_blocks) - offsets, 8)]
        )
        block_hashes = mix64(
            blocks + (block_idx.view(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
        )
        return mix64(
            segment_sums(block_hashes, counts_to_offsets(n_blocks))
            + lengths.view(np.uint64)
        )

    def numbered(self, mask: np.ndarray) -> "NumberedWords":
        """Dictionary-encode the runs of bytes selected by ``mask``."""
        spans = self.runs(mask)
        buffers = map(
            pa.py_buffer,
            (counts_to_offsets(spans.ends - spans.starts), self.data[mask]),
        )
        words = pa.Array.from_buffers(
            pa.large_binary(), len(spans.starts), [None, *buffers]
        )
        encoded = words.dictionary_encode()
        return NumberedWords(spans, encoded.indices.to_numpy(), encoded.dictionary)


class NumberedWords(NamedTuple):
    """Dictionary-encoded words: their ``spans``, and ``codes`` into the binary ``distinct``."""

    spans: Spans
    codes: np.ndarray
    distinct: pa.Array


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window at every offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal keys."""
    return np.diff(
        np.flatnonzero(keys[1:] != keys[:-1]), prepend=-1, append=len(keys) - 1
    )


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Given group sizes, return each element's position in its group, offset by ``starts``."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0, and unsigned integers wrap on overflow."""
    totals = np.zeros(
        len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = bounds[:-1] < bounds[1:]
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def window_hashes(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Return an order-sensitive hash of each window of ``widths`` 64-bit values at ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(np.max(widths, initial=0)):
        updated = mix64(hashes + values.take(starts + step, mode="clip"))
        hashes = np.where(step < widths, updated, hashes)
    return hashes
