"""Vectorised byte-level operations and whitespace tokenisation for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    GOLDEN_GAMMA,
    iter_slices_by_size,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Texts are processed in chunks of this size so that temporary arrays stay small and fit in the CPU cache.
CHUNK_BYTES = 1 << 20

# Matches runs of space, tab, line feed, vertical tab, form feed and carriage return, except a single space.
_COLLAPSIBLE_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _COLLAPSIBLE_WHITESPACE_PATTERN, " ")


def iter_document_chunks(
    docs: pa.Table, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of ``docs`` in batches containing about ``chunk_bytes`` bytes of ``text``."""
    for batch in docs.to_batches():
        for rows in iter_slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[rows]


def to_ragged_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array without nulls to a ragged byte array: flat data and row offsets."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes, several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def extract_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the given byte slices as a binary array. Slices may overlap."""
    return to_binary_array(
        data.take(concat_ranges(starts, ends - starts)),
        lengths_to_offsets(ends - starts),
    )


def remove_slices(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return each text with the given byte slices removed. Slices must be in ascending order and may overlap."""
    starts = np.maximum(starts, np.append(0, ends)[:-1])
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    return to_binary_array(
        data[keep_mask],
        bounds
        - lengths_to_offsets(ends - starts)[np.searchsorted(ends, bounds, "right")],
    )


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset from 0 to ``len(data)`` inclusive as a uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def fingerprint_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit fingerprint over the full contents of each slice."""
    block_counts = (ends - starts + 7) >> 3
    bounds = lengths_to_offsets(block_counts)
    positions = np.repeat(starts - 8 * bounds[:-1], block_counts) + np.arange(
        0, 8 * bounds[-1], 8
    )
    remaining = np.repeat(ends, block_counts) - positions
    values = sliding_uint64(data)[positions] & _LOW_BYTE_MASKS.take(
        remaining, mode="clip"
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        mix64(values + remaining.view(np.uint64) * GOLDEN_GAMMA), out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[bounds])


class Words:
    """A batch of texts split into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.byte_bounds = to_ragged_bytes(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit fingerprint of each word."""
        return fingerprint_slices(self.data, self.starts, self.ends)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        words = to_binary_array(
            self.data.compress(self._in_word),
            lengths_to_offsets(self.ends - self.starts),
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
