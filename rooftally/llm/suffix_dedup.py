"""Exact substring deduplication of a corpus using suffix arrays.

A suffix array over the whole corpus would not fit in one task. Instead, each window is shuffled as part of an
excerpt, partitioned by its minimiser (its substring with the lowest hash). Identical windows therefore land in the
same suffix array, where they are adjacent and share a long common prefix, so the result matches that of a single
global suffix array.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import concat_ranges, rolling_fingerprints, mix64
from rooftally.llm.excerpts import (
    ExcerptBatch,
    RepeatDetector,
    AnchorRuns,
    flatten_spans,
    total_span_length,
    with_repeated_spans,
)
from rooftally.llm.exchange import FingerprintLookup, find_repeated_fingerprints
from rooftally.llm.suffix_array import SuffixArray
from rooftally.llm.tasks import Shards, apply_in_chunks, unused_column_name
from rooftally.llm.texts import (
    to_ragged_bytes,
    sliding_uint64,
    text_or_empty,
    remove_slices,
)

WINDOW_BYTES = 200

_MIN_ANCHOR_BYTES = 8
_WINDOWS_PER_CHUNK = 1 << 16


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove every byte of the UTF-8 texts covered by a ``window``-byte substring that occurs more than once.

    All occurrences count, including overlapping ones within a document, but windows never cross document
    boundaries. Adds ``n_bytes``, ``n_removed``, ``removed`` (the maximal spans, end-exclusive) and ``kept`` (the
    remaining bytes, which may contain partial characters).

    Every row is returned, with or without an id. Null text is treated as empty, and texts shorter than a window
    are never modified. Duplicate rows count as repeats, and long texts are not truncated. Other columns are
    preserved unless they share a name with an output column. Empty input returns no rows.
    """
    return with_repeated_spans(docs, _create_detector(window), "removed").withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_removed": total_span_length("removed"),
            "kept": apply_in_chunks(
                docs.sparkSession,
                _remove_byte_spans,
                "binary",
                text_or_empty(),
                F.col("removed"),
            ),
        }
    )


def strip_repeated_text(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove every character that overlaps a span found by :func:`remove_repeated_bytes`.

    Only ``text`` changes, and only in rows with repeated spans. Documents that lose all of their text are dropped.
    """
    spans = unused_column_name(docs, "spans")
    no_repeats = F.size(spans) == 0
    stripped = apply_in_chunks(
        docs.sparkSession,
        partial(_remove_byte_spans, characters=True),
        "binary",
        text_or_empty(),
        F.col(spans),
    )
    return (
        with_repeated_spans(docs, _create_detector(window), spans)
        .filter(
            no_repeats | (total_span_length(spans) < F.octet_length(text_or_empty()))
        )
        .withColumn(
            "text", F.when(no_repeats, F.col("text")).otherwise(stripped.cast("string"))
        )
        .drop(spans)
    )


class SuffixArrayDetector(RepeatDetector):
    """Detects repeated byte windows, using minimisers as anchors and a suffix array for exact comparison."""

    def shared_anchors(self, shards: Shards) -> DataFrame:
        return find_repeated_fingerprints(
            shards, lambda texts: [self._minimisers(*to_ragged_bytes(texts))[1]]
        )

    def cut(self, texts: pa.Array, counts: FingerprintLookup) -> ExcerptBatch:
        data, bounds = to_ragged_bytes(texts)
        runs, anchors = self._minimisers(data, bounds)
        is_shared = counts.of(anchors) > 1
        runs = runs.select(is_shared)
        return ExcerptBatch(
            runs,
            anchors[is_shared],
            bounds,
            data,
            runs.first,
            runs.first + runs.windows + self.window - 1,
        )

    def part(self, text: Column, start: Column, length: Column) -> Column:
        return F.substring(text, start + 1, length)

    def repeated(
        self,
        texts: pa.Array,
        leads: np.ndarray,
        windows: np.ndarray,
        copies: np.ndarray,
    ) -> np.ndarray:
        data, bounds = to_ragged_bytes(texts)
        suffix_array = SuffixArray(data)
        group_ids = np.empty(len(data), np.int32)
        group_ids[suffix_array.order] = np.cumsum(
            suffix_array.common_prefixes() < self.window, dtype=np.int32
        )
        # Keep only suffixes that start one of an excerpt's windows; the others would cross into the next excerpt.
        group_ids = group_ids[concat_ranges(bounds[:-1], windows)]
        return np.bincount(group_ids, np.repeat(copies, windows)).take(group_ids) > 1

    def _minimisers(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[AnchorRuns, np.ndarray]:
        """Return the runs of windows that share a minimiser, and each minimiser's fingerprint.

        Hashing is done in fixed-size chunks, even within a single long text.
        """
        chunk_results = []
        for offset in range(0, len(data) + 1, _WINDOWS_PER_CHUNK):
            chunk = data[offset : offset + _WINDOWS_PER_CHUNK + self.window - 1]
            hashes = rolling_fingerprints(
                sliding_uint64(chunk).copy(), self.anchor_length, covered=8
            )
            row, first, windows, anchor = self.runs(
                hashes, np.clip(bounds - offset, 0, len(chunk))
            )
            chunk_results.append(
                (row, first + offset, windows, anchor + offset, hashes[anchor])
            )
        *runs, min_hashes = map(np.concatenate, zip(*chunk_results, strict=True))
        # Minimum hashes are skewed towards small values, so rehash them to get a uniform distribution.
        return AnchorRuns(*runs), mix64(min_hashes)


def _create_detector(window: int) -> SuffixArrayDetector:
    if window < _MIN_ANCHOR_BYTES:
        raise ValueError(f"a window has at least {_MIN_ANCHOR_BYTES} bytes")
    # Short anchors match by chance and long ones make excerpts overlap; power-of-two lengths are cheapest to hash.
    return SuffixArrayDetector(
        window, max(1 << (window // 3).bit_length() - 1, _MIN_ANCHOR_BYTES)
    )


def _remove_byte_spans(
    texts: pa.Array, spans: pa.Array, characters: bool = False
) -> pa.Array:
    data, bounds = to_ragged_bytes(texts)
    rows, starts, ends = flatten_spans(spans, bounds)
    if characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        for _ in range(3):
            starts -= is_continuation[starts] & (starts > bounds[rows])
            ends += is_continuation[ends] & (ends < bounds[rows + 1])
    return remove_slices(data, bounds, starts, ends)
