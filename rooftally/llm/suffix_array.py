"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), with longest common prefix (LCP) arrays."""

from __future__ import annotations

import numpy as np

from rooftally.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from rooftally.llm.texts import sliding_uint64

# Suffixes are compared this many bytes at a time.
_BYTES_PER_STEP = 7


class SuffixArray:
    """Suffix array over one task's bytes. ``order[i]`` is the start offset of the ``i``-th smallest suffix.

    A suffix is S-type if it is smaller than the suffix starting at the next byte, and L-type otherwise.
    """

    def __init__(self, data: np.ndarray) -> None:
        self._data = data
        # Each sort key packs the next bytes followed by their count, so a prefix sorts before any longer string.
        key_lengths = np.minimum(np.arange(len(data), -1, -1), _BYTES_PER_STEP).view(
            np.uint64
        )
        self._heads = (
            sliding_uint64(data, ">").astype(np.uint64) >> 8 << 8 | key_lengths
        )
        is_s_type = self._smaller_than_successor()
        self.order = self._induce(
            self._sort_directly(np.flatnonzero(is_s_type)), is_s_type
        )

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: each sorted suffix's common prefix length with the previous one, or 0 for the first.

        If two adjacent suffixes are preceded by the same byte, their LCP is one less than that of the suffixes starting
        at that byte. Only the remaining, irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
        """
        size = len(self._data)
        previous_suffix = np.full(size, size)
        previous_suffix[self.order[1:]] = self.order[:-1]
        preceding_bytes = np.append(np.int16(-1), self._data)
        irreducible = np.flatnonzero(
            preceding_bytes[:-1] != preceding_bytes.take(previous_suffix)
        )

        match_ends = np.zeros(size, np.int64)
        positions = irreducible
        previous_positions = previous_suffix[irreducible]
        while len(irreducible):
            key_xor = self._heads.take(positions) ^ self._heads.take(previous_positions)
            mismatched = np.flatnonzero(key_xor != 0)
            tied = np.flatnonzero(key_xor == 0)
            key_xor, ends = key_xor[mismatched], positions[mismatched]
            n_equal_bytes = sum(
                (key_xor < 1 << 8 * byte).view(np.int8)
                for byte in range(1, _BYTES_PER_STEP + 1)
            )
            match_ends[irreducible[mismatched]] = ends + np.minimum(
                n_equal_bytes, size - np.maximum(ends, previous_positions[mismatched])
            )
            irreducible = irreducible[tied]
            positions = positions[tied] + _BYTES_PER_STEP
            previous_positions = previous_positions[tied] + _BYTES_PER_STEP
        return np.maximum.accumulate(match_ends).take(self.order) - self.order

    def _smaller_than_successor(self) -> np.ndarray:
        run_offsets = find_run_offsets(self._data)
        is_ascending = (
            np.diff(self._data[run_offsets[:-1]].astype(np.int16), append=np.int16(-1))
            > 0
        )
        return np.repeat(is_ascending, np.diff(run_offsets))

    def _sort_directly(self, suffixes: np.ndarray) -> np.ndarray:
        """Stage one: sort by the leading bytes, then sort each tied group by its next bytes until no ties remain."""
        order = suffixes[np.argsort(self._heads[suffixes])]
        ranks = np.arange(len(order))
        positions = order.copy()
        keys = self._heads.take(positions)
        is_group_start = np.ones(len(order) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        depth = 0
        while len(tied := np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))):
            depth += _BYTES_PER_STEP
            ranks = ranks[tied]
            positions = positions[tied] + _BYTES_PER_STEP
            is_group_start = np.append(is_group_start[tied], True)
            keys = self._heads.take(positions)
            descents = np.flatnonzero((keys[1:] < keys[:-1]) & ~is_group_start[1:-1])
            if len(descents):
                group_offsets = np.flatnonzero(is_group_start)
                unsorted_groups = np.searchsorted(group_offsets, descents, "right")
                unsorted_groups = unsorted_groups[
                    find_run_offsets(unsorted_groups)[:-1]
                ]
                sizes = (
                    group_offsets[unsorted_groups] - group_offsets[unsorted_groups - 1]
                )
                members = concat_ranges(group_offsets[unsorted_groups - 1], sizes)
                sorted_members = members[
                    np.lexsort((keys[members], np.repeat(unsorted_groups, sizes)))
                ]
                positions[members], keys[members] = (
                    positions[sorted_members],
                    keys[sorted_members],
                )
                order[ranks[members]] = positions[members] - depth
            is_group_start[1:-1] |= keys[1:] != keys[:-1]
        return order

    def _induce(
        self, sorted_s_suffixes: np.ndarray, is_s_type: np.ndarray
    ) -> np.ndarray:
        """Stage two: scan the first-byte buckets, appending each suffix's L-type predecessor to that predecessor's bucket.

        L-type suffixes come first within a bucket. Consecutive placed but unscanned suffixes are processed as one batch.
        """
        data = self._data
        order = np.empty(len(data), np.int64)
        bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
        s_type_counts = np.bincount(data.compress(is_s_type), minlength=256)
        order[concat_ranges(bucket_offsets[1:] - s_type_counts, s_type_counts)] = (
            sorted_s_suffixes
        )
        follows_l_type = np.append(False, ~is_s_type)
        write_offsets = bucket_offsets[:-1].copy()

        def append_predecessors(suffixes: np.ndarray) -> None:
            predecessors = suffixes.compress(follows_l_type.take(suffixes)) - 1
            buckets = data.take(predecessors)
            counts = np.bincount(buckets, minlength=256)
            order[concat_ranges(write_offsets, counts)] = predecessors[
                np.argsort(buckets, kind="stable")
            ]
            np.add(write_offsets, counts, out=write_offsets)

        append_predecessors(np.array([len(data)]))
        for byte in np.flatnonzero(np.diff(bucket_offsets)):
            scan_start = bucket_offsets[byte]
            while scan_start < bucket_offsets[byte + 1]:
                scan_end = (
                    write_offsets[byte]
                    if write_offsets[byte] > scan_start
                    else bucket_offsets[byte + 1]
                )
                append_predecessors(order[scan_start:scan_end])
                scan_start = scan_end
        return order
