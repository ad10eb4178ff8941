from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from rooftally.llm.bpe import ByteBpe, encode_documents
from rooftally.llm.packing import (
    fill_batches,
    optimal_boundaries,
    pack_documents,
    plan_batches,
)
from tests.llm.corpora import make_edge_case_rows, make_documents_df, sort_rows
from tests.llm.test_bpe import library, ranks


@given(st.lists(st.integers(1, 12), min_size=1, max_size=60), st.integers(1, 4))
def test_optimal_boundaries_minimise_padding(lengths, n_buckets):
    def padded_size(boundaries):
        return sum(
            min(boundary for boundary in boundaries if boundary >= length)
            for length in lengths
        )

    actual = optimal_boundaries(np.bincount(lengths), n_buckets)

    assert len(actual) <= n_buckets
    assert padded_size(actual) == min(
        padded_size([*splits, max(lengths)])
        for splits in combinations(range(1, 13), n_buckets - 1)
    )


def test_plan_assigns_each_token_once_and_fills_batches(frame):
    rng = random.Random(0)
    rows = [*enumerate(rng.choice([7, 7, rng.randint(1, 90)]) for _ in range(400))]
    rows += [
        (None, 5),
        (500, None),
        (501, 0),
        (502, -1),
        (503, 64),
        (503, 64),
        (504, 1000),
    ]
    lengths_df = frame(
        [(*row, 1) for row in rows], "doc_id long, n_tokens long, bucket int"
    )
    expected = [
        (doc_id, start, min(max(n_tokens or 0, 0) - start, 32))
        for doc_id, n_tokens in rows
        for start in range(0, max(n_tokens or 0, 1), 32)
    ]

    plan = plan_batches(
        lengths_df, max_length=32, buckets=4, token_budget=100
    ).collect()

    assert sort_rows(row[:3] for row in plan) == sort_rows(expected)
    boundaries = optimal_boundaries(
        np.bincount([max(row[2], 1) for row in expected]), 4
    )
    batches = defaultdict(list)
    for row in plan:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 100
        assert len(slots) == 100 // length or (batch_id + 1, length) not in batches
    assert sort_rows(
        plan_batches(lengths_df.repartition(5), 32, 4, 100).collect()
    ) == sort_rows(plan)


def test_filled_batches_contain_all_documents(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    tokenizer = ByteBpe(ranks())
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = [*library().encode_ordinary(text or ""), 50256]
        expected += [
            (doc_id, ids[start : start + 512]) for start in range(0, len(ids), 512)
        ]

    plan_df = pack_documents(docs_df, tokenizer, max_length=512, token_budget=2048)
    batches = fill_batches(
        plan_df, encode_documents(docs_df, tokenizer), end_id=50256, pad_id=-1
    ).collect()

    slots = [
        slot
        for batch in batches
        for slot in zip(batch.doc_ids, batch.lengths, batch.token_ids, strict=True)
    ]
    assert sort_rows(
        (doc_id, ids[:length]) for doc_id, length, ids in slots
    ) == sort_rows(expected)
    assert all(set(ids[length:]) <= {-1} for _, length, ids in slots)
    assert all(np.array(batch.token_ids).size <= 2048 for batch in batches)


def test_handles_empty_input(spark):
    assert (
        pack_documents(make_documents_df(spark, []), ByteBpe(ranks())).collect() == []
    )
