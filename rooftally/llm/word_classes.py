"""Exchange clustering (Kneser and Ney, 1993): assign words to classes to maximise the class bigram likelihood."""

from __future__ import annotations

import numpy as np

# Two classes are reserved and never change: end of text, and words too rare to cluster.
END, RARE, FIRST_FREE = 0, 1, 2


def cluster_words_by_exchange(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Return the class of each word, given word bigram counts. Words 0 and 1 represent the two reserved classes.

    Words, ordered by descending frequency, are first assigned to classes round-robin. Each sweep then moves every
    word in turn to the class with the largest likelihood gain, until no word moves or ``max_sweeps`` is reached.
    The likelihood never decreases.
    """
    classes = np.arange(len(bigrams))
    classes[FIRST_FREE:] = FIRST_FREE + (classes[FIRST_FREE:] - FIRST_FREE) % (
        n_classes - FIRST_FREE
    )
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for word in range(FIRST_FREE, len(classes)):
            current_class = classes[word]
            self_count = bigrams[word, word]
            right_counts = np.bincount(classes, bigrams[word], n_classes)
            left_counts = np.bincount(classes, bigrams[:, word], n_classes)
            right_counts[current_class] -= self_count
            left_counts[current_class] -= self_count
            _add_word_counts(
                class_bigrams, current_class, -left_counts, -right_counts, -self_count
            )
            gains = _compute_likelihood_gains(
                class_bigrams, left_counts, right_counts, self_count
            )
            best_class = FIRST_FREE + gains[FIRST_FREE:].argmax()
            classes[word] = (
                best_class
                if gains[best_class] > gains[current_class]
                else current_class
            )
            _add_word_counts(
                class_bigrams, classes[word], left_counts, right_counts, self_count
            )
        if np.array_equal(previous_classes, classes):
            break
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def compute_neighbour_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain of assigning a word to a class (column), per neighbour in a given class (row).

    Rows list the left-neighbour classes, then the right-neighbour classes. This is the exchange criterion for words
    whose counts are negligible relative to the class counts, so any number of them can be reassigned in parallel.
    """
    smoothed = class_bigrams + len(class_bigrams) * np.outer(
        *2
        * [(class_bigrams.sum(axis=1) + 1) / (class_bigrams.sum() + len(class_bigrams))]
    )
    pmi = np.log(
        smoothed * smoothed.sum() / np.outer(smoothed.sum(axis=1), smoothed.sum(axis=0))
    )
    return np.vstack([pmi, pmi.T])


def _add_word_counts(
    class_bigrams: np.ndarray,
    target_class: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, target_class] += left_counts
    class_bigrams[target_class] += right_counts
    class_bigrams[target_class, target_class] += self_count


def _compute_likelihood_gains(
    class_bigrams: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word to each class.

    Up to a constant, the log-likelihood is the sum of n log n over class bigrams minus twice that sum over classes.
    """
    baseline = _n_log_n(class_bigrams)
    diagonal = np.diag(class_bigrams)
    class_totals = class_bigrams.sum(axis=1)
    deltas = (
        _n_log_n(class_bigrams + right_counts)
        - baseline
        + _n_log_n(class_bigrams.T + left_counts)
        - baseline.T
    )
    np.fill_diagonal(
        deltas,
        _n_log_n(diagonal + left_counts + right_counts + self_count)
        - np.diag(baseline),
    )
    return deltas.sum(axis=1) - 2 * (
        _n_log_n(class_totals + right_counts.sum() + self_count)
        - _n_log_n(class_totals)
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
