"""Tests for the array helpers, the fingerprint exchange and connected components."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rooftally.llm.arrays import FingerprintIndex, iter_slices_by_size
from rooftally.llm.components import find_connected_components
from rooftally.llm.exchange import FingerprintLookup, find_repeated_fingerprints
from rooftally.llm.tasks import Shards
from rooftally.llm.texts import Words
from rooftally.operators import skew
from rooftally.session import session_settings
from tests.llm.corpora import make_edge_case_rows, make_documents_df, split_words

KEYS = st.lists(st.integers(0, 2**64 - 1) | st.sampled_from([0, 2**64 - 1]))


@given(KEYS, KEYS)
def test_fingerprint_index_finds_exactly_the_indexed_keys(keys, other_keys):
    indexed_keys = sorted(set(keys))

    positions = FingerprintIndex(np.array(indexed_keys, np.uint64)).find(
        np.array(keys + other_keys, np.uint64)
    )

    assert positions.tolist() == [
        indexed_keys.index(key) if key in indexed_keys else -1
        for key in keys + other_keys
    ]


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_input_and_exceed_limit_by_at_most_one_item(sizes):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in iter_slices_by_size(np.array(sizes, int), 10)
    ]

    assert sum(chunks, []) == sizes
    assert all(sum(chunk[:-1]) < 10 for chunk in chunks)


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x00 abé", max_size=40)))
def test_words_split_on_ascii_whitespace_and_map_to_unique_fingerprints(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    vocabulary, word_ids = words.numbered()
    decoded_words = [word.decode() for word in vocabulary.take(word_ids).to_pylist()]

    assert [decoded_words[start:end] for start, end in pairwise(words.bounds)] == [
        split_words(text) for text in texts
    ]
    assert (
        len(set(zip(decoded_words, words.fingerprints(), strict=True)))
        == len(set(words.fingerprints()))
        == len(vocabulary)
    )


def test_each_shard_receives_global_counts_for_its_fingerprints(spark):
    rows = make_edge_case_rows()
    shards = Shards.of(make_documents_df(spark, rows))
    expected = Counter(word for _, text in rows for word in split_words(text))

    shard_counts = find_repeated_fingerprints(
        shards, lambda texts: [Words(texts).fingerprints()]
    ).toArrow()

    assert shards.count > 1
    for row in shards.docs.collect():
        lookup = FingerprintLookup(
            shard_counts.filter(shard_counts["shard"].to_numpy() == row.shard),
            default=1,
        )
        actual = lookup.of(Words(pa.array([row.text])).fingerprints())
        assert actual.tolist() == [expected[word] for word in split_words(row.text)]


def test_connected_components_of_chain_and_star_spanning_partitions(
    frame, spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 7)
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(-5, 40)),
        (500, 500),
        (7, 999),
    ]

    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        actual = dict(
            find_connected_components(frame(edges, "a long, b long")).collect()
        )

    assert actual == dict.fromkeys(chain, 100) | dict.fromkeys(
        [*range(-5, 40), 999], -5
    )
