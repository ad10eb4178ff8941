"""A bag-of-character-n-grams text classifier, based on Joulin et al. (2017) and Bojanowski et al. (2017).

A word vector is the mean of its subword embeddings: the whole word and its n-grams of three to five characters.
A text vector is the mean of its word vectors, and a linear softmax layer maps it to probabilities. The embeddings
and softmax layer are trained jointly. An unseen misspelling still shares most of its n-grams with known words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.arrays import (
    FingerprintIndex,
    iter_slices_by_size,
    lengths_to_offsets,
    count_distinct,
    concat_ranges,
    offsets_to_row_indices,
)
from rooftally.llm.texts import CHUNK_BYTES, Words, to_ragged_bytes, fingerprint_slices

_NGRAM_SIZES = 3, 4, 5
_BUCKET_BITS = 22
_CHARACTERS_PER_CHUNK = 1 << 15
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”…–—"

# Smooth each text's mean with this many zero vectors so that a single word cannot dominate a very short text.
_NEUTRAL_WORDS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most ``subwords`` subwords get an embedding: those that are, with high confidence, at least ``min_rate_ratio``
    times as frequent under label 1. The rest keep the zero vector. ``sparsity`` is the regularization penalty on an
    embedding's contribution to the logits, which keeps spuriously correlated features near zero.
    """

    dimensions: int = 16
    subwords: int = 4096
    min_rate_ratio: float = 1.5
    steps: int = 300
    learning_rate: float = 0.5
    sparsity: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Binary subword classifier. ``buckets`` holds sorted hash buckets, one for each row of ``embeddings``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        config: TrainingConfig,
    ) -> SubwordModel:
        """Train on 0/1 labels with full-batch Adam, weighting each text by ``sample_weights``."""
        buckets = _select_predictive_buckets(texts, labels, config)
        rows, columns, values = _compute_bucket_weights(texts, buckets)
        rng = np.random.default_rng(config.seed)
        model = cls(
            buckets,
            np.zeros((len(buckets), config.dimensions)),
            rng.normal(size=(config.dimensions, 2)),
            np.log(np.bincount(labels, sample_weights, 2) + [1.0, 0.1]),
        )
        parameters = model.embeddings, model.weights, model.bias
        optimizer = _Adam(parameters)
        for step in range(config.steps if len(buckets) else 0):
            errors = (
                model._softmax(rows, columns, values, len(texts)) - np.eye(2)[labels]
            ) * sample_weights[:, None]
            logit_gradients = _sparse_product(
                columns, rows, values, errors, len(buckets)
            )
            logits = model.embeddings @ model.weights
            logit_gradients += (
                config.sparsity
                * logits
                / np.sqrt(np.square(logits).sum(axis=1, keepdims=True) + 1)
            )
            gradients = (
                logit_gradients @ model.weights.T,
                model.embeddings.T @ logit_gradients,
                errors.sum(axis=0),
            )
            optimizer.descend(
                gradients, config.learning_rate * (1 - step / config.steps)
            )
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. A text without words is scored as the zero vector."""
        return self._softmax(*_compute_bucket_weights(texts, self.buckets), len(texts))[
            :, 1
        ].copy()

    def _softmax(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_texts: int
    ) -> np.ndarray:
        # Averaging commutes with the linear layer, and two logits are cheaper to average than full embeddings.
        logits = (
            _sparse_product(
                rows, columns, values, self.embeddings @ self.weights, n_texts
            )
            + self.bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _BagOfWords:
    """Word counts for a batch of texts, with each distinct word mapped to its subword hash buckets."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts)
        vocabulary, word_ids = words.numbered()
        row_word_keys, counts = count_distinct(
            offsets_to_row_indices(words.bounds) << 32 | word_ids
        )
        self.rows = row_word_keys >> 32
        self.words = row_word_keys & 0xFFFFFFFF
        self.n_words = len(vocabulary)
        self.shares = counts / (np.diff(words.bounds)[self.rows] + _NEUTRAL_WORDS)

        normalized = pc.utf8_lower(
            pc.utf8_trim(vocabulary.view(pa.string()), _PUNCTUATION)
        )
        self._data, self._byte_bounds = to_ragged_bytes(
            pc.binary_join_element_wise("<", normalized, ">", "")
        )

    def subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(word_ids, buckets)`` arrays covering every subword of every distinct word, in bounded chunks."""
        yield np.arange(self.n_words), self._buckets(
            self._byte_bounds[:-1], self._byte_bounds[1:]
        )
        char_offsets = np.append(
            np.flatnonzero(self._data >> 6 != 0b10), len(self._data)
        )
        word_offsets = np.searchsorted(char_offsets, self._byte_bounds)
        word_ids = offsets_to_row_indices(word_offsets)
        for chunk_start, ngram_size in product(
            range(0, len(word_ids), _CHARACTERS_PER_CHUNK), _NGRAM_SIZES
        ):
            ngram_starts = np.arange(
                chunk_start, min(chunk_start + _CHARACTERS_PER_CHUNK, len(word_ids))
            )
            ngram_starts = ngram_starts[
                ngram_starts + ngram_size <= word_offsets[word_ids[ngram_starts] + 1]
            ]
            yield word_ids[ngram_starts], self._buckets(
                char_offsets[ngram_starts], char_offsets[ngram_starts + ngram_size]
            )

    def _buckets(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        low, high = (starts[0], ends[-1]) if len(starts) else (0, 0)
        return (
            fingerprint_slices(self._data[low:high], starts - low, ends - low)
            >> 64 - _BUCKET_BITS
        )


def _iter_bag_chunks(texts: pa.Array) -> Iterator[tuple[slice, _BagOfWords]]:
    return (
        (chunk, _BagOfWords(texts[chunk]))
        for chunk in iter_slices_by_size(
            pc.binary_length(texts).to_numpy(), CHUNK_BYTES
        )
    )


def _compute_bucket_weights(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each given bucket's weight in each text's mean vector, as a sparse COO matrix (rows, columns, values)."""
    index = FingerprintIndex(buckets)
    coo_chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for chunk, bags in _iter_bag_chunks(texts):
        n_subwords = np.zeros(bags.n_words, np.int64)
        matches = []
        for word_ids, subword_buckets in bags.subwords():
            np.add.at(n_subwords, word_ids, 1)
            columns = index.find(subword_buckets)
            matches.append((word_ids << 32 | columns)[columns >= 0])
        word_ids, columns = np.divmod(np.sort(np.concatenate(matches)), 1 << 32)
        matches_per_word = np.bincount(word_ids, minlength=bags.n_words)
        values = bags.shares / n_subwords[bags.words]
        repeats = matches_per_word[bags.words]
        columns = columns[
            concat_ranges(lengths_to_offsets(matches_per_word)[bags.words], repeats)
        ]
        coo_chunks.append(
            (
                np.repeat(bags.rows + chunk.start, repeats),
                columns,
                np.repeat(values, repeats),
            )
        )
    return tuple(map(np.concatenate, zip(*coo_chunks, strict=True)))


def _select_predictive_buckets(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select the buckets most predictive of label 1, ranked by log rate ratio minus two standard errors."""
    bucket_counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for chunk, bags in _iter_bag_chunks(texts):
        doc_frequencies = np.bincount(
            labels[chunk][bags.rows] * bags.n_words + bags.words,
            minlength=2 * bags.n_words,
        )
        doc_frequencies = doc_frequencies.reshape(2, -1).astype(np.float32)
        for word_ids, subword_buckets in bags.subwords():
            for label in (0, 1):
                np.add.at(
                    bucket_counts[label],
                    subword_buckets.view(np.int64),
                    doc_frequencies[label, word_ids],
                )
    totals = bucket_counts.sum(axis=1, keepdims=True, dtype=np.float64)
    if not totals.all():
        return np.empty(0, np.uint64)
    buckets = np.flatnonzero(bucket_counts[1])
    smoothed_counts = bucket_counts[:, buckets] + 2 * totals / totals.sum()
    rates = smoothed_counts / totals
    scores = np.log(rates[1] / rates[0]) - 2 * np.sqrt(
        (1 / smoothed_counts).sum(axis=0)
    )
    top_indices = np.argsort(-scores, kind="stable")[: config.subwords]
    return np.sort(
        buckets[top_indices[scores[top_indices] > np.log(config.min_rate_ratio)]]
    ).view(np.uint64)


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(rows, values * vector.take(columns), n_rows)
            for vector in dense.T
        ],
        axis=1,
    )


class _Adam:
    """Adam optimizer (Kingma and Ba) with the default decay rates. Updates parameters in place."""

    def __init__(self, parameters: tuple[np.ndarray, ...]) -> None:
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def descend(self, gradients: tuple[np.ndarray, ...], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (np.square(gradient) - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
