"""A class-based bigram language model (Brown et al., 1992) with no limit on vocabulary size.

P(word | previous word) is P(word's class | previous word's class) times P(word | its class). A text is tokenized
into ASCII-lowercased words followed by one end token, which also serves as the context of the first word.

Classes are learned by exchange clustering in two phases. The most frequent words, whose assignments affect each
other, are reassigned sequentially using exact bigram counts. All other words are then assigned in one parallel pass,
each in the task that aggregates its neighbour counts. All counts cover the full training set. The vocabulary remains
a distributed table keyed by 64-bit fingerprints, and each document shard receives only the entries for its own words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rooftally.llm.arrays import (
    FingerprintIndex,
    offsets_to_row_indices,
    find_run_offsets,
)
from rooftally.llm.exchange import (
    FingerprintLookup,
    lookup_fingerprints,
    reduce_by_bucket,
    partition_fingerprint_counts,
    unpack_messages,
)
from rooftally.llm.tasks import Shards, stage
from rooftally.llm.texts import (
    Words,
    to_ragged_bytes,
    iter_document_chunks,
    fingerprint_slices,
)
from rooftally.llm.word_classes import (
    END,
    FIRST_FREE,
    RARE,
    count_class_bigrams,
    cluster_words_by_exchange,
    compute_neighbour_gains,
)
from rooftally.plans.staging import temporary_stages

N_CLASSES = 64
COMMON_WORDS = 1500
MAX_SWEEPS = 8

# Additive smoothing, applied to every word count and to the single out-of-vocabulary (OOV) entry.
SMOOTHING = 0.5

# Words below this count stay in the rare class, which the model uses to learn the contexts of OOV words.
_MIN_ASSIGNMENT_COUNT = 2
# Low bits reserved for packing a class id and its side (left or right neighbour) with a count or fingerprint.
_CLASS_BITS = 12
_ASSIGNMENT_BATCH_SIZE = 8192
_END_TOKEN_KEY = 0

_COUNTS_SCHEMA = pa.schema({"key": pa.int64(), "count": pa.int64()})
_CELLS_SCHEMA = pa.schema({"cell": pa.int32(), "count": pa.int64()})
_ASSIGNMENTS_SCHEMA = pa.schema({"short_key": pa.int64(), "placed": pa.int32()})
_SCORES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "n_tokens", "n_known"], pa.int64()),
        **dict.fromkeys(["base_score", "score"], pa.float64()),
    }
)


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted class-based bigram language model.

    ``vocabulary`` holds the fingerprint ``key``, ``count`` and ``word_class`` of each training token. ``pairs`` is
    the class bigram count matrix, and ``class_sizes`` is the number of words in each class.
    """

    vocabulary: DataFrame
    pairs: np.ndarray
    class_sizes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = N_CLASSES,
        common_words: int = COMMON_WORDS,
        max_sweeps: int = MAX_SWEEPS,
    ) -> ClassBigramModel:
        """Fit the model on all rows, including duplicates. With empty input, every word is out of vocabulary."""
        if not FIRST_FREE < n_classes <= 1 << _CLASS_BITS - 1:
            raise ValueError(
                f"there are from {FIRST_FREE + 1} to {1 << _CLASS_BITS - 1} classes"
            )
        with temporary_stages() as retain:
            shards = Shards.of(docs)
            partial_counts = stage(partition_fingerprint_counts(shards, _token_keys))
            counts = stage(
                reduce_by_bucket(shards, partial_counts, _merge_counts, _COUNTS_SCHEMA)
            )
            vocabulary = retain(
                stage(
                    _cluster_vocabulary(
                        shards, counts, n_classes, common_words, max_sweeps
                    )
                )
            )

            def count_shard_bigrams(shard: pa.Table, entries: pa.Table) -> pa.Table:
                cells = (
                    _bigram_cells(classes, n_classes)
                    for _, _, classes, _ in _lookup_tokens(shard, entries)
                )
                return _nonzero_cells(
                    sum(
                        np.bincount(chunk_cells, minlength=n_classes**2)
                        for chunk_cells in cells
                    )
                )

            cells = shards.apply_with(
                _entries(shards, partial_counts, vocabulary),
                count_shard_bigrams,
                _CELLS_SCHEMA,
            )
            class_bigrams = _sum_cells_to_matrix(cells, n_classes)
        class_sizes = dict(vocabulary.groupBy("word_class").count().collect())
        return cls(
            vocabulary,
            class_bigrams,
            np.array(
                [class_sizes.get(word_class, 0) for word_class in range(n_classes)]
            ),
        )

    @property
    def train_tokens(self) -> int:
        """The total number of training tokens."""
        return int(self.pairs.sum())

    def classes_of(self, words: Sequence[str]) -> list[int]:
        """Return each word's class. The empty string denotes the end token, and OOV words map to the rare class."""
        data, offsets = to_ragged_bytes(pc.ascii_lower(pa.array(words, pa.string())))
        keys = fingerprint_slices(data, offsets[:-1], offsets[1:]).view(np.int64)
        keys_df = self.vocabulary.sparkSession.createDataFrame(pa.table({"key": keys}))
        class_by_key = dict(
            self.vocabulary.join(keys_df, "key", "left_semi")
            .select("key", "word_class")
            .collect()
        )
        return [class_by_key.get(key, RARE) for key in keys.tolist()]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of the full text, and ``base_score`` is the same under a unigram model.
        Both models are normalized over the training vocabulary plus one OOV entry. A null or empty text is scored
        as just the end token, and texts are never truncated. Scores depend only on the text, so duplicate texts
        score equally. Empty input returns no rows.
        """
        class_totals = self.pairs.sum(axis=0) + SMOOTHING * (
            self.class_sizes + (np.arange(len(self.pairs)) == RARE)
        )
        smoothed_counts = (
            self.pairs + len(class_totals) * class_totals / class_totals.sum()
        )
        transitions = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        # Lift is P(class | previous class) / P(class), and applies equally to every word in the class.
        is_nonempty = class_totals > 0
        log_lifts = np.zeros_like(transitions)
        log_lifts[:, is_nonempty] = np.log10(
            transitions[:, is_nonempty] * class_totals.sum() / class_totals[is_nonempty]
        )

        def score_shard(shard: pa.Table, entries: pa.Table) -> pa.Table:
            batches = []
            for chunk, counts, classes, offsets in _lookup_tokens(shard, entries):
                base_score = np.add.reduceat(
                    np.log10((counts + SMOOTHING) / class_totals.sum()), offsets[:-1]
                )
                log_lift = np.add.reduceat(
                    log_lifts.take(_bigram_cells(classes, len(log_lifts))), offsets[:-1]
                )
                n_known = np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64)
                batches.append(
                    pa.record_batch(
                        [
                            chunk["doc_id"],
                            np.diff(offsets),
                            n_known,
                            base_score,
                            base_score + log_lift,
                        ],
                        _SCORES_SCHEMA,
                    )
                )
            return pa.Table.from_batches(batches, _SCORES_SCHEMA)

        with temporary_stages() as retain:
            shards = Shards.of(docs)
            entries = _entries(
                shards,
                partition_fingerprint_counts(shards, _token_keys),
                self.vocabulary,
            )
            scores = retain(
                stage(shards.apply_with(entries, score_shard, _SCORES_SCHEMA))
            )
        return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token fingerprints of each text as a ragged array."""
    words = Words(pc.ascii_lower(texts))
    return np.insert(
        words.fingerprints(), words.bounds[1:], _END_TOKEN_KEY
    ), words.bounds + np.arange(len(words.bounds))


def _token_keys(texts: pa.Array) -> list[np.ndarray]:
    return [_tokenize(texts)[0]]


def _sort_counts_by_key(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = unpack_messages(parcels)
    order = np.argsort(keys, kind="stable")
    return keys[order], counts[order]


def _merge_counts(parcels: pa.Table) -> pa.Table:
    keys, counts = _sort_counts_by_key(parcels)
    run_starts = find_run_offsets(keys)[:-1]
    return pa.table(
        [keys[run_starts].view(np.int64), np.add.reduceat(counts, run_starts)],
        schema=_COUNTS_SCHEMA,
    )


def _entries(shards: Shards, parcels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return lookup_fingerprints(
        shards,
        parcels,
        vocabulary.selectExpr("key", f"(count << {_CLASS_BITS}) + word_class AS value"),
    )


def _lookup_tokens(
    shard: pa.Table, entries: pa.Table
) -> Iterator[tuple[pa.RecordBatch, *tuple[np.ndarray, ...]]]:
    """Yield each chunk of a shard with its tokens' training counts, classes and row offsets."""
    lookup = FingerprintLookup(entries, default=RARE)
    for chunk in iter_document_chunks(shard):
        keys, offsets = _tokenize(chunk["text"])
        packed_values = lookup.of(keys)
        yield chunk, packed_values >> _CLASS_BITS, packed_values & (
            1 << _CLASS_BITS
        ) - 1, offsets


def _bigram_cells(symbols: np.ndarray, size: int) -> np.ndarray:
    """Return the flat index of each bigram in a ``size`` by ``size`` matrix.

    Every text ends with the end token, so rolling by one gives the correct context across text boundaries.
    """
    return np.roll(symbols, 1) * size + symbols


def _nonzero_cells(counts: np.ndarray) -> pa.Table:
    cells = np.flatnonzero(counts)
    return pa.table([cells, counts[cells]], schema=_CELLS_SCHEMA)


def _sum_cells_to_matrix(cells: DataFrame, size: int) -> np.ndarray:
    totals = stage(cells.groupBy("cell").agg(F.sum("count").alias("count"))).toArrow()
    matrix = np.zeros((size, size))
    matrix.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return matrix


def _cluster_vocabulary(
    shards: Shards,
    counts: DataFrame,
    n_classes: int,
    common_words: int,
    max_sweeps: int,
) -> DataFrame:
    """Cluster the words and return the vocabulary with a ``word_class`` column."""
    meets_min_count = F.col("count") >= _MIN_ASSIGNMENT_COUNT
    top_words = (
        counts.where(meets_min_count & (F.col("key") != _END_TOKEN_KEY))
        .orderBy(F.desc("count"), "key")
        .limit(common_words)
    )
    common_keys = np.append(_END_TOKEN_KEY, top_words.toArrow()["key"])
    word_ids = np.append(END, np.arange(FIRST_FREE, len(common_keys) + 1))
    order = np.argsort(common_keys.view(np.uint64))
    size = len(common_keys) + 1
    index = FingerprintIndex(common_keys.view(np.uint64)[order])
    word_id_lookup = np.append(word_ids[order], RARE)

    def count_common_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(size * size, np.int64)
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_document_chunks(pa.table(batch))
        ):
            np.add.at(
                cell_counts,
                _bigram_cells(
                    word_id_lookup[index.find(_tokenize(chunk["text"])[0])], size
                ),
                1,
            )
        yield from _nonzero_cells(cell_counts).to_batches()

    bigrams = _sum_cells_to_matrix(
        shards.docs.select("text").mapInArrow(
            count_common_bigrams, from_arrow_schema(_CELLS_SCHEMA)
        ),
        size,
    )
    classes = cluster_words_by_exchange(bigrams, n_classes, max_sweeps)
    gains = compute_neighbour_gains(count_class_bigrams(bigrams, classes, n_classes))

    def build_neighbour_keys(texts: pa.Array) -> list[np.ndarray]:
        keys = _tokenize(texts)[0]
        token_classes = classes.view(np.uint64)[word_id_lookup[index.find(keys)]]
        rare_idx = np.flatnonzero(token_classes == RARE)
        key_prefixes = keys[rare_idx] >> _CLASS_BITS << _CLASS_BITS
        return [
            np.append(
                key_prefixes | token_classes[rare_idx - 1],
                key_prefixes | token_classes[rare_idx + 1] + n_classes,
            )
        ]

    neighbour_counts = partition_fingerprint_counts(shards, build_neighbour_keys)
    assignments = stage(
        reduce_by_bucket(
            shards,
            neighbour_counts,
            lambda parcels: _assign_word_classes(parcels, gains),
            _ASSIGNMENTS_SCHEMA,
        )
    )
    common_classes = counts.sparkSession.createDataFrame(
        pa.table({"key": common_keys, "listed": classes[word_ids].astype(np.int32)})
    )
    word_class = F.coalesce(
        "listed", F.when(meets_min_count, F.col("placed")), F.lit(RARE)
    ).alias("word_class")
    return (
        counts.join(
            assignments,
            F.shiftrightunsigned("key", _CLASS_BITS) == F.col("short_key"),
            "left",
        )
        .join(F.broadcast(common_classes), "key", "left")
        .select("key", "count", word_class)
    )


def _assign_word_classes(parcels: pa.Table, gains: np.ndarray) -> pa.Table:
    """Assign each word in a bucket to the class with the highest gain, given its neighbour counts."""
    packed_keys, counts = _sort_counts_by_key(parcels)
    keys, neighbour_classes = (
        part.view(np.int64) for part in np.divmod(packed_keys, 1 << _CLASS_BITS)
    )
    offsets = find_run_offsets(keys)
    rows = offsets_to_row_indices(offsets)
    assignments = np.empty(len(offsets) - 1, np.int32)
    for start, end in pairwise(
        [*range(0, len(assignments), _ASSIGNMENT_BATCH_SIZE), len(assignments)]
    ):
        batch = slice(offsets[start], offsets[end])
        neighbour_counts = np.bincount(
            (rows[batch] - start) * len(gains) + neighbour_classes[batch],
            counts[batch],
            (end - start) * len(gains),
        )
        assignments[start:end] = RARE + (
            neighbour_counts.reshape(-1, len(gains)) @ gains[:, RARE:]
        ).argmax(axis=1)
    return pa.table([keys[offsets[:-1]], assignments], schema=_ASSIGNMENTS_SCHEMA)
