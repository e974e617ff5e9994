"""Deep-shallow suffix sorting, based on Manzini and Ferragina (Algorithmica, 2004).

Suffixes are bucketed by their first two bytes, and multikey quicksort sorts each bucket by the next
few. Suffixes that are still tied share a long prefix, on which quicksort would need a pass every
few bytes. A blind trie sorts each such group with a single full comparison per suffix. Every step
is vectorized across all groups with NumPy.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tabsmith.llm.words import (
    counts_to_offsets,
    uint64_windows,
    group_indices,
    positions_in_group,
    run_lengths,
)

# A group switches from quicksort to a trie once its common prefix reaches this many bytes.
SHALLOW_DEPTH = 10
# Maximum group size for a trie. Quicksort keeps partitioning larger groups.
TRIE_SIZE = 48

_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


class SuffixArray(NamedTuple):
    """Suffix indices in sorted ``order``, and whether each is ``tied`` with its predecessor."""

    order: np.ndarray
    tied: np.ndarray

    @property
    def repeats(self) -> np.ndarray:
        """A mask, in input order, of the suffixes that duplicate an earlier one."""
        is_duplicate = np.zeros(len(self.order), bool)
        is_duplicate[self.order[self.tied]] = True
        return is_duplicate


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, depth: int, bucket_sizes: np.ndarray
) -> SuffixArray:
    """Stable-sort the suffixes at ``starts`` by their first ``depth`` bytes (``depth >= 8``).

    ``bucket_sizes`` divides the suffixes into consecutive groups, each sorted independently.
    """
    if not len(starts):
        return SuffixArray(np.arange(0), np.zeros(0, bool))
    prefix_keys = (group_indices(bucket_sizes) << 8 | text[starts]) << 8 | text[
        starts + 1
    ]
    result = SuffixArray(
        np.argsort(prefix_keys, kind="stable"), np.zeros(len(starts), bool)
    )
    sizes = run_lengths(prefix_keys[result.order])
    deep_groups = _multikey_quicksort(
        uint64_windows(text, ">"), starts, depth, sizes, result
    )
    _blind_sort(sliding_window_view(text, depth), starts, *deep_groups, result)
    return result


def _multikey_quicksort(
    keys: np.ndarray,
    starts: np.ndarray,
    depth: int,
    sizes: np.ndarray,
    result: SuffixArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Three-way partition groups on their next eight bytes. Return the groups left to trie-sort."""
    order, tied = result
    group_offsets, sizes = counts_to_offsets(sizes)[:-1][sizes > 1], sizes[sizes > 1]
    prefix_lengths = np.full(len(sizes), 2)
    deep_groups = [np.zeros((2, 0), np.int64)]
    rng = np.random.default_rng(0)
    while len(sizes):
        positions = positions_in_group(sizes, group_offsets)
        bounds = counts_to_offsets(sizes)[:-1]
        suffix_ids = order[positions]
        # The last key overlaps bytes already known to be equal, to avoid reading past the depth.
        key_offsets = starts[suffix_ids] + np.repeat(
            np.minimum(prefix_lengths, depth - 8), sizes
        )
        key = keys[key_offsets].astype(np.uint64)
        pivot = np.repeat(key[bounds + (sizes * rng.random()).astype(np.int64)], sizes)
        partition = 3 * group_indices(sizes) + (key >= pivot) + (key > pivot)
        permutation = np.argsort(partition, kind="stable")
        order[positions], partition = suffix_ids[permutation], partition[permutation]

        sizes = run_lengths(partition)
        run_starts, sizes = counts_to_offsets(sizes)[:-1][sizes > 1], sizes[sizes > 1]
        group_offsets, prefix_lengths = (
            positions[run_starts],
            (prefix_lengths[:, None] + [0, 8, 0]).ravel()[partition[run_starts]],
        )
        is_equal = prefix_lengths >= depth
        tied[positions_in_group(sizes[is_equal] - 1, group_offsets[is_equal] + 1)] = (
            True
        )
        is_deep = ~is_equal & (prefix_lengths >= SHALLOW_DEPTH) & (sizes <= TRIE_SIZE)
        deep_groups.append([group_offsets[is_deep], sizes[is_deep]])
        group_offsets, sizes, prefix_lengths = (
            column[~(is_equal | is_deep)]
            for column in (group_offsets, sizes, prefix_lengths)
        )
    return tuple(np.concatenate(deep_groups, axis=1))


def _blind_sort(
    windows: np.ndarray,
    starts: np.ndarray,
    group_offsets: np.ndarray,
    sizes: np.ndarray,
    result: SuffixArray,
) -> None:
    positions = positions_in_group(sizes, group_offsets)
    suffix_ids = result.order[positions]
    tries = _BlindTries(windows, starts[suffix_ids], sizes)
    for index in range(1, sizes.max(initial=0)):
        tries.insert(np.flatnonzero(sizes > index), index)
    sorted_positions = (
        np.repeat(group_offsets, sizes) + tries.count_smaller() + tries.copy_number
    )
    result.order[sorted_positions] = suffix_ids
    result.tied[sorted_positions] = tries.copy_number > 0


class _BlindTries:
    """One binary trie per group of strings. A node stores only the bit at which it branches.

    Node ``i`` is created by inserting string ``i``. ``links`` holds two children per node, followed
    by one root per group. A negative link ``~i`` is the leaf for string ``i``.
    """

    def __init__(self, windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.windows = windows
        self.starts = starts
        self.sizes = sizes
        self.first_string = counts_to_offsets(sizes)[:-1]
        self.roots = 2 * len(starts) + np.arange(len(sizes))
        self.links = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~self.first_string]
        )
        self.branch_bit = np.zeros(len(starts), np.int64)
        self.n_copies = np.zeros(len(starts), np.int64)
        self.copy_number = np.zeros(len(starts), np.int64)

    def insert(self, groups: np.ndarray, index: int) -> None:
        """Insert each group's string at ``index``: find the closest leaf, compare, then branch."""
        strings = self.first_string[groups] + index
        roots = self.roots[groups]
        no_limit = np.full(len(strings), 8 * self.windows.shape[1])
        leaves = ~self.links[self._descend(strings, roots, no_limit)]
        new_starts = self.starts[strings]
        leaf_starts = self.starts[leaves]
        mismatch_offset = (
            self.windows[new_starts] != self.windows[leaf_starts]
        ).argmax(axis=1)
        diff_bits = (
            self.windows[new_starts, mismatch_offset]
            ^ self.windows[leaf_starts, mismatch_offset]
        )

        is_duplicate = diff_bits == 0
        self.n_copies[leaves[is_duplicate]] += 1
        self.copy_number[strings[is_duplicate]] = self.n_copies[leaves[is_duplicate]]

        strings = strings[~is_duplicate]
        bit = (8 * mismatch_offset + _LEADING_ZEROS[diff_bits])[~is_duplicate]
        link = self._descend(strings, roots[~is_duplicate], bit)
        side = self._bit(strings, bit)
        self.branch_bit[strings] = bit
        self.links[2 * strings + side] = ~strings
        self.links[2 * strings + 1 - side] = self.links[link]
        self.links[link] = strings

    def count_smaller(self) -> np.ndarray:
        """For each string, count the strings in its group that sort strictly before it."""
        counts = np.zeros(len(self.starts), np.int64)
        strings = np.arange(len(counts))
        nodes = np.repeat(self.links[self.roots], self.sizes)
        while len(strings := strings[nodes >= 0]):
            nodes = nodes[nodes >= 0]
            side = self._bit(strings, self.branch_bit[nodes])
            counts[strings] += (
                side * np.bincount(nodes[side == 0], minlength=len(counts))[nodes]
            )
            nodes = self.links[2 * nodes + side]
        return counts

    def _descend(
        self, strings: np.ndarray, roots: np.ndarray, bit_limit: np.ndarray
    ) -> np.ndarray:
        """Return each path's first link to a leaf or a node branching at or past ``bit_limit``."""
        link = roots.copy()
        active = np.arange(len(strings))
        while len(active):
            nodes = self.links[link[active]]
            can_descend = (nodes >= 0) & (self.branch_bit[nodes] < bit_limit[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            link[active] = 2 * nodes + self._bit(
                strings[active], self.branch_bit[nodes]
            )
        return link

    def _bit(self, strings: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return self.windows[self.starts[strings], bit >> 3] >> (7 - (bit & 7)) & 1
