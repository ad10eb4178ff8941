from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from rooftally.llm import queries
from rooftally.llm.class_model import ClassBigramModel
from rooftally.llm.word_classes import (
    FIRST_FREE,
    RARE,
    count_class_bigrams,
    cluster_words_by_exchange,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    split_lowercase_words,
    read_document_rows,
    make_invalid_id_rows,
)

PARTS_OF_SPEECH = [
    [f"{pos}{n}" for n in range(12)] for pos in ("article", "noun", "verb")
]


def generate_sentences():
    rng = random.Random(0)
    return [
        (5000 + n, " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * 4))
        for n in range(300)
    ]


def tokenize(text):
    return [*split_lowercase_words(text), ""]


def test_exchange_clustering_converges_to_local_optimum():
    asymmetric_counts = np.random.default_rng(0).integers(0, 30, (14, 14)) ** 2
    bigrams = (asymmetric_counts + asymmetric_counts.T).astype(float)

    def log_likelihood(classes):
        counts = count_class_bigrams(bigrams, classes, 6)
        return sum(n * math.log(n) for n in counts.flat if n) - 2 * sum(
            n * math.log(n) for n in counts.sum(1) if n
        )

    classes = cluster_words_by_exchange(bigrams, 6, max_sweeps=50)

    moves = product(range(FIRST_FREE, 14), range(FIRST_FREE, 6))
    candidates = [
        np.where(np.arange(14) == word, target, classes) for word, target in moves
    ]
    assert log_likelihood(classes) == pytest.approx(
        max(map(log_likelihood, candidates)), abs=1e-6
    )


def test_common_and_uncommon_words_cluster_by_part_of_speech(spark):
    model = ClassBigramModel.fit(
        make_documents_df(spark, generate_sentences()), n_classes=5, common_words=27
    )

    assert sorted(tuple(set(model.classes_of(words))) for words in PARTS_OF_SPEECH) == [
        (2,),
        (3,),
        (4,),
    ]


def test_scores_match_product_of_transition_and_emission_probabilities(spark):
    train_rows = make_edge_case_rows() + make_invalid_id_rows() + generate_sentences()
    rows = [
        *train_rows,
        (6000, "never seen Noun3 before"),
        (6001, "verb1 noun1 article1"),
    ]
    model = ClassBigramModel.fit(
        make_documents_df(spark, train_rows), n_classes=8, common_words=40
    )
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    classes = dict(zip(counts, model.classes_of(list(counts)), strict=True))
    class_bigrams = Counter(
        pair
        for _, text in train_rows
        for pair in pairwise(map(classes.get, ["", *tokenize(text)]))
    )
    class_totals = Counter({RARE: 0.5})
    for word, count in counts.items():
        class_totals[classes[word]] += count + 0.5

    def probability(prev_word, word):
        prev_class = classes.get(prev_word, RARE)
        word_class = classes.get(word, RARE)
        context_count = sum(
            class_bigrams[prev_class, next_class] for next_class in range(8)
        )
        transition = (
            class_bigrams[prev_class, word_class]
            + 8 * class_totals[word_class] / class_totals.total()
        ) / (context_count + 8)
        return transition * (counts[word] + 0.5) / class_totals[word_class]

    actual = model.score(make_documents_df(spark, rows)).collect()

    expected = [
        sum(math.log10(probability(*pair)) for pair in pairwise(["", *tokenize(text)]))
        for _, text in rows
    ]
    assert sum(
        probability("noun1", word) for word in [*counts, "unseen"]
    ) == pytest.approx(1)
    assert sorted(row.score for row in actual) == pytest.approx(sorted(expected))
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in actual
    )


def test_handles_empty_input(spark):
    model = ClassBigramModel.fit(make_documents_df(spark, []))

    assert model.score(make_documents_df(spark, [(1, "all unseen")])).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    tokens = {doc_id: tokenize(text) for doc_id, text in read_document_rows(data_dir)}
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)

    actual = queries.class_model_scores(spark, data_dir).collect()

    assert len(actual) == len(tokens)
    for row in actual:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts)
        )
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.9
