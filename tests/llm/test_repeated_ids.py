"""Tests for skewed corpora in which most rows share one id or have a null id."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from rooftally.llm import queries, tasks, toxicity
from rooftally.llm.class_model import ClassBigramModel
from rooftally.llm.jaccard import drop_near_duplicates
from rooftally.llm.suffix_dedup import remove_repeated_bytes
from rooftally.llm.token_files import (
    LibraryTokenizer,
    read_token_files,
    write_token_files,
)
from rooftally.session import session_settings
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.llm.test_token_files import expected_documents

REPEATED = (7, generate_text(1, 100))
ANONYMOUS = (None, generate_text(2, 100))
ROWS = (
    [REPEATED] * 101
    + [ANONYMOUS] * 100
    + [(8, replace_random_words(REPEATED[1], 0, 1))]
)
ROWS += [(n, generate_text(n, 100)) for n in range(10, 110)]


@pytest.fixture(autouse=True)
def few_repeats_fill_a_shard(monkeypatch):
    monkeypatch.setattr(tasks, "_MAX_REPEATED_SHARE", 0.001)


def test_sharding_distributes_duplicate_rows_evenly_without_loss(spark):
    shards = tasks.Shards.of(make_documents_df(spark, ROWS))

    sharded_rows = shards.docs.collect()

    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(ROWS)
    for doc_id in (7, None):
        shard_counts = Counter(
            row.shard for row in sharded_rows if row.doc_id == doc_id
        ).values()
        assert (
            len(shard_counts) == shards.count > 1
            and max(shard_counts) - min(shard_counts) <= 1
        )


def test_repeated_bytes_are_removed_from_every_duplicate_row(spark):
    expected = [
        bytes(remaining)
        for _, remaining in brute_force_remove_repeats(
            [text.encode() for _, text in ROWS], 200
        )
    ]

    actual = remove_repeated_bytes(make_documents_df(spark, ROWS)).collect()

    assert Counter(bytes(row.kept) for row in actual) == Counter(expected)
    assert {len(row.removed) for row in actual if row.doc_id in (7, None)} == {1}


def test_near_dedup_keeps_one_row_per_duplicate_id_and_all_null_ids(spark):
    deduped_rows = drop_near_duplicates(make_documents_df(spark, ROWS)).collect()

    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [7, *[None] * 100, *range(10, 110)]
    )


def test_class_model_trains_on_and_scores_every_duplicate_row(spark):
    model = ClassBigramModel.fit(
        make_documents_df(spark, ROWS), n_classes=4, common_words=10
    )

    scores = model.score(make_documents_df(spark, ROWS)).collect()

    assert model.train_tokens == sum(len(split_words(text)) + 1 for _, text in ROWS)
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in ROWS
    )


def test_toxicity_training_samples_one_example_per_labelled_id(
    spark, frame, monkeypatch
):
    sample_sizes = []
    original_fn = toxicity._within_budget
    monkeypatch.setattr(
        toxicity,
        "_within_budget",
        lambda df, budget: sample_sizes.append(df.count()) or original_fn(df, budget),
    )
    labels_df = frame([(7, 1)] * 50 + [(10, 1), (11, 0)], "doc_id long, toxic int")

    toxicity.train_toxicity_model(
        make_documents_df(spark, ROWS), labels_df, examples_per_label=2
    )

    assert sample_sizes == [3]


def test_null_id_rows_are_distributed_evenly_across_token_file_partitions(
    spark, tmp_path
):
    rows = [(None, generate_text(n, 5)) for n in range(90)]
    tokenizer = LibraryTokenizer(queries.tokenizer_path(queries.TOKENIZER_FILE))

    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        write_token_files(
            make_documents_df(spark, rows), str(tmp_path), tokenizer, end_id=0
        )

    assert list(map(len, pq.read_table(tmp_path / "blocks")["doc_ids"])) == [30, 30, 30]
    assert read_token_files(spark, str(tmp_path)).orderBy(
        "start"
    ).collect() == expected_documents(rows)
