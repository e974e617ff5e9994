"""Shingle sets and MinHash signatures using one-permutation hashing.

Each shingle is hashed once and assigned to a signature bin, which keeps its minimum hash (Li, Owen
and Zhang 2012). Empty bins are filled by optimal densification (Shrivastava 2017): each copies the
first non-empty bin in its own random probe sequence, which is the same for all documents. Two
signatures then match in a bin with a probability equal to the sets' Jaccard similarity.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tabsmith.llm.words import (
    GOLDEN_GAMMA,
    Texts,
    counts_to_offsets,
    mix64,
    group_indices,
    positions_in_group,
    segment_sums,
    window_hashes,
)
from tabsmith.operators.splitting import DEFAULT_SEED

_EMPTY_BIN = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """Sorted distinct shingle hashes. Text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[a:b])
            for a, b in pairwise(self.bounds.tolist())
        ]


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures of ``bands * rows`` bins over shingles of ``shingle_words`` words.

    Sets with similarity ``s`` share no LSH band with probability ``(1 - s ** rows) ** bands``: by
    default 5 in a million at 0.8, and less than one in ten billion at 0.88 or above.
    """

    shingle_words: int = 5
    bands: int = 40
    rows: int = 6
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.rows) < 1:
            raise ValueError("shingle_words, bands and rows must be positive")

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Return each text's distinct 64-bit shingle hashes, after lowercasing ASCII letters.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        view = Texts.of(texts).ascii_lower()
        words = view.runs(view.in_word())
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        shingle_starts = positions_in_group(counts, words.bounds[:-1])
        word_hashes = view.hashes(words.starts, words.ends)
        hashes = window_hashes(word_hashes, shingle_starts, np.repeat(widths, counts))

        bounds = counts_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        distinct = hashes != np.roll(hashes, 1)
        distinct[bounds[:-1][counts > 0]] = True
        return ShingleSets(
            hashes[distinct], counts_to_offsets(segment_sums(distinct, bounds))
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one signature row per set. The signature of an empty set is not meaningful."""
        n_bins = self.bands * self.rows
        permuted = mix64(sets.hashes + np.uint64(self.seed % 2**64))
        min_hashes = np.full(len(sets.sizes) * n_bins, _EMPTY_BIN)
        np.minimum.at(
            min_hashes,
            group_indices(sets.sizes) * n_bins + _scaled(permuted, n_bins),
            permuted,
        )

        dense = min_hashes.copy()
        empty_idx = np.flatnonzero(
            (min_hashes == _EMPTY_BIN) & np.repeat(sets.sizes > 0, n_bins)
        )
        bin_idx = empty_idx % n_bins
        for probe_bins in self._lenders:
            dense[empty_idx] = probed = min_hashes[
                empty_idx - bin_idx + probe_bins[bin_idx]
            ]
            empty_idx = empty_idx[probed == _EMPTY_BIN]
            bin_idx = bin_idx[probed == _EMPTY_BIN]
        return dense.reshape(-1, n_bins)

    def buckets(self, sets: ShingleSets) -> np.ndarray:
        """Return one row of LSH bucket keys per set, derived from each band's index and bins."""
        bins = self.signatures(sets).ravel()
        band_hashes = window_hashes(bins, np.arange(0, len(bins), self.rows), self.rows)
        return band_hashes.reshape(-1, self.bands) + np.arange(
            self.bands, dtype=np.uint64
        )

    @cached_property
    def _lenders(self) -> np.ndarray:
        """Densification probe targets, indexed by ``[attempt, bin]``. No bin repeats a probe."""
        n_bins = self.bands * self.rows
        states = np.arange(n_bins**2, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(
            self.seed % 2**64
        )
        return np.argsort(mix64(states).reshape(n_bins, n_bins), axis=0).astype(
            np.int32
        )


def _scaled(hashes: np.ndarray, n: int) -> np.ndarray:
    """Map hashes uniformly to ``[0, n)`` using their high bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).view(np.int64)
