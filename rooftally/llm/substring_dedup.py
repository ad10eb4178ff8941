"""Word-level substring deduplication using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains a complete block. The
blocks are indexed, and the index is probed at every word position. A block's matches are then extended word by word
in both directions for as long as some of them remain equal. All matches of a block are extended together by
partition refinement, so even a passage shared by a million documents needs no pairwise comparisons. Extensions
from neighbouring blocks overlap and merge into the maximal exact repeats.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    UINT64_MAX,
    lengths_to_offsets,
    concat_ranges,
    rolling_fingerprints,
)
from rooftally.llm.excerpts import (
    ExcerptBatch,
    RepeatDetector,
    flatten_spans,
    total_span_length,
    with_repeated_spans,
)
from rooftally.llm.exchange import FingerprintLookup, find_repeated_fingerprints
from rooftally.llm.tasks import Shards, apply_in_chunks
from rooftally.llm.texts import Words, collapse_whitespace, text_or_empty, remove_slices

WINDOW_WORDS = 35


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs at another position in the corpus.

    Words are split on any ASCII whitespace and compared without normalization. All occurrences are removed,
    including overlapping ones within a document, and the whitespace after each remaining word is preserved.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed``, the maximal half-open spans of word positions.

    Every row is returned, including rows without an id. Null text becomes empty, and text shorter than a window
    is unchanged. Duplicate rows count as repeats. Texts are searched in full regardless of length. Other columns
    are preserved unless their names collide with the added ones, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    marked_df = with_repeated_spans(
        docs, BlockAnchorDetector(window, (window + 1) // 2), "removed"
    )
    deduplicated = apply_in_chunks(
        docs.sparkSession,
        _remove_word_spans,
        "text binary, n_words long",
        text_or_empty(),
        F.col("removed"),
    )
    return marked_df.withColumns(
        {
            "text": deduplicated["text"].cast("string"),
            "n_words": deduplicated["n_words"],
            "n_removed": total_span_length("removed"),
        }
    )


class BlockAnchorDetector(RepeatDetector):
    """Repeat detector that anchors each word window at one of the indexed blocks it contains."""

    def shared_anchors(self, shards: Shards) -> DataFrame:
        return find_repeated_fingerprints(shards, self._probes_and_blocks, indexed=True)

    def cut(self, texts: pa.Array, counts: FingerprintLookup) -> ExcerptBatch:
        words = Words(texts)
        probes = rolling_fingerprints(words.fingerprints(), self.anchor_length)
        is_match = counts.of(probes) > 1
        runs = self.runs(np.where(is_match, probes >> 1, UINT64_MAX), words.bounds)
        runs = runs.select(is_match[runs.anchor])
        starts = words.starts[runs.first]
        ends = words.ends[runs.first + runs.windows + self.window - 2]
        return ExcerptBatch(
            runs, probes[runs.anchor], words.bounds, words.data, starts, ends
        )

    def part(self, text: Column, start: Column, length: Column) -> Column:
        words = F.split(collapse_whitespace(text.cast("string")), " ")
        return F.array_join(F.slice(words, start + 1, length), " ").cast("binary")

    def repeated(
        self,
        texts: pa.Array,
        anchor_offsets: np.ndarray,
        window_counts: np.ndarray,
        copy_counts: np.ndarray,
    ) -> np.ndarray:
        words = Words(texts)
        vocabulary, word_ids = words.numbered()
        anchor_positions = words.bounds[:-1] + anchor_offsets

        def extend_matches(
            classes: np.ndarray, distances: Iterable[int]
        ) -> list[np.ndarray]:
            """Return the equivalence classes of the matches, initially and after each additional word."""
            next_word_ids = (
                word_ids.take(anchor_positions + distance, mode="clip")
                for distance in distances
            )
            return list(
                accumulate(
                    next_word_ids,
                    lambda acc, ids: _refine_classes(acc, ids, len(vocabulary)),
                    initial=classes,
                )
            )

        max_extension = self.window - self.anchor_length
        block_classes = extend_matches(
            np.zeros_like(anchor_positions), range(self.anchor_length)
        )[-1]
        left_classes = extend_matches(block_classes, range(-1, -max_extension - 1, -1))
        right_classes = extend_matches(
            block_classes, range(self.anchor_length, self.window)
        )

        window_offsets = lengths_to_offsets(window_counts)
        is_repeated = np.zeros(window_offsets[-1], bool)
        for n_left in range(max_extension + 1):
            rows = np.flatnonzero(
                (n_left <= anchor_offsets) & (anchor_offsets - n_left < window_counts)
            )
            classes = _refine_classes(
                left_classes[n_left][rows],
                right_classes[max_extension - n_left][rows],
                len(anchor_positions),
            )
            is_repeated[window_offsets[rows] + anchor_offsets[rows] - n_left] = (
                np.bincount(classes, copy_counts[rows])[classes] > 1
            )
        return is_repeated

    def _probes_and_blocks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        fingerprints = rolling_fingerprints(words.fingerprints(), self.anchor_length)
        text_starts = words.bounds[:-1]
        lengths = np.diff(words.bounds)
        n_blocks = lengths // self.anchor_length
        block_starts = (
            np.repeat(text_starts, n_blocks)
            + concat_ranges(0, n_blocks) * self.anchor_length
        )
        return (
            fingerprints[
                concat_ranges(
                    text_starts, np.maximum(lengths - self.anchor_length + 1, 0)
                )
            ],
            fingerprints[block_starts],
        )


def _refine_classes(
    classes: np.ndarray, values: np.ndarray, n_values: int
) -> np.ndarray:
    """Split equivalence classes by ``values`` and renumber the resulting classes from 0."""
    return (
        pa.array(classes * n_values + values)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    rows, starts, ends = flatten_spans(spans, words.bounds)
    next_word_starts = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.byte_bounds[rows + 1]
    )
    remaining_texts = remove_slices(
        words.data, words.byte_bounds, words.starts[starts], next_word_starts
    )
    return pa.StructArray.from_arrays(
        [remaining_texts, np.diff(words.bounds)], ["text", "n_words"]
    )
