"""NumPy building blocks for the work inside one task: ragged arrays, runs and 64-bit fingerprints.

A ragged array is a flat array together with its *bounds*: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

UINT64_MAX = np.uint64(2**64 - 1)

# Odd multipliers with well-spread bits: the golden ratio, and the two of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive rows of the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value of a ragged array, the row that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def count_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    runs = find_run_offsets(ordered)
    return ordered[runs[:-1]], np.diff(runs)


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to less than ``limit`` plus the size of their last item."""
    return (
        slice(*ends)
        for ends in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow column of lists of numbers as a ragged array. A null list is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values in which every bit of the result depends on all bits of the input."""
    for multiplier in _MIX_MULTIPLIERS:
        values = values ^ (values >> 31)
        values *= multiplier
    return values ^ (values >> 31)


def rolling_reduce(
    values: np.ndarray, width: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Combine every ``width`` consecutive items by doubling, given values that stand for ``covered`` items each."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def rolling_fingerprints(
    values: np.ndarray, width: int, covered: int = 1
) -> np.ndarray:
    """A fingerprint of every ``width`` consecutive items."""
    return mix64(
        rolling_reduce(
            values,
            width,
            lambda left, right: mix64(left + GOLDEN_GAMMA) + right,
            covered,
        )
    )


class FingerprintIndex:
    """Finds keys among sorted, distinct, evenly spread 64-bit values, through a directory of their high bits."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = np.append(keys, UINT64_MAX)
        self._lowest, self._highest = self._keys[0], self._keys[max(len(keys) - 1, 0)]
        self._shift = max(
            int(self._highest - self._lowest).bit_length() - len(keys).bit_length() - 1,
            0,
        )
        self._directory = lengths_to_offsets(np.bincount(self._slots(keys)))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key, or -1 if it is absent."""
        positions = self._directory.take(
            self._slots(np.clip(wanted, self._lowest, self._highest))
        )
        found = self._keys.take(positions)
        behind = np.flatnonzero(found < wanted)
        while len(behind):
            positions[behind] += 1
            found[behind] = self._keys[positions[behind]]
            behind = behind[found[behind] < wanted[behind]]
        return np.where(
            (found == wanted) & (positions < len(self._keys) - 1), positions, -1
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys - self._lowest) >> self._shift).view(np.int64)
