from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rooftally.llm import queries
from rooftally.llm.subword_model import SubwordModel
from rooftally.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
    make_invalid_id_rows,
)

# Synthetic toxic vocabulary for these tests.
INSULTS = ["blockhead", "nincompoop", "dunderpate"]


def make_labelled_rows(count: int = 400) -> list[tuple[int, str, int]]:
    rng = random.Random(0)
    insults_by_id = {
        n: " ".join(rng.choices(INSULTS, k=2)) if n % 5 == 0 else ""
        for n in range(7000, 7000 + count)
    }
    return [
        (
            n,
            f"{generate_text(n, 30)} {insults} {generate_text(n * n, 30)}",
            int(bool(insults)),
        )
        for n, insults in insults_by_id.items()
    ]


@pytest.fixture(scope="module")
def tables(spark, frame):
    labels = [(doc_id, label) for doc_id, _, label in make_labelled_rows()] + [
        (1, None),
        (None, 1),
        (123456, 1),
        (7000, 1),
    ]
    docs_df = make_documents_df(
        spark,
        [row[:2] for row in make_labelled_rows()]
        + make_edge_case_rows()
        + make_invalid_id_rows(),
    )
    return docs_df, frame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(tables):
    return train_toxicity_model(*tables)


def test_model_detects_unseen_misspellings(model):
    misspellings = ["blockheaad", "NINCOMPOOOP!", "dunderp4te", "(blokhead)"]

    scores = model.probabilities(
        pa.array(
            [
                f"{generate_text(1, 30)} {word} {word}"
                for word in [*misspellings, "harmless"]
            ]
        )
    )

    assert (scores >= 0.3).tolist() == [True] * len(misspellings) + [False]


def test_scores_every_row_without_truncating_text(spark, model):
    non_toxic_rows = make_edge_case_rows() + make_invalid_id_rows()
    docs_df = make_documents_df(
        spark, [*non_toxic_rows, (8000, generate_text(3, 30_000) + " blockhead" * 1500)]
    )

    scored_df = score_toxicity(docs_df, model)

    expected = [*((doc_id, 0) for doc_id, _ in non_toxic_rows), (8000, 1)]
    assert sort_rows(scored_df.select("doc_id", "predicted").collect()) == sort_rows(
        expected
    )
    assert scored_df.where("score IS NULL OR NOT score BETWEEN 0 AND 1").isEmpty()
    assert sort_rows(
        drop_toxic(docs_df, model).select("doc_id", "text").collect()
    ) == sort_rows(non_toxic_rows)
    assert_extra_columns_preserved(scored_df)


def test_training_sample_is_bounded_and_weights_preserve_label_distribution(
    tables, monkeypatch
):
    monkeypatch.setattr(SubwordModel, "fit", lambda *args: args)

    _, labels, sample_weights, _ = train_toxicity_model(*tables, examples_per_label=10)
    texts = train_toxicity_model(*tables, bytes_per_label=3000)[0]

    assert np.bincount(labels).max() == 10
    assert np.average(labels, weights=sample_weights) == pytest.approx(0.2, abs=0.01)
    assert 4000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 6000


def test_model_trained_without_toxic_examples_drops_no_rows(spark, tables):
    docs_df, labels_df = tables

    for model in (
        train_toxicity_model(docs_df, labels_df.where("toxic = 0")),
        train_toxicity_model(docs_df.limit(0), labels_df),
    ):
        assert drop_toxic(docs_df, model).count() == docs_df.count()
        assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_accuracy_on_held_out_documents(spark, data_root):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()

    scores = queries.toxicity_scores(spark, str(data_root / "sf0.1")).toPandas()

    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(labels)
    # Some low-quality documents are labelled toxic even though their text no longer contains an insult.
    assert held_out.query("toxic == 1 and quality == 1").predicted.mean() > 0.97
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
