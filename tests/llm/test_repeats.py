"""Tests for word- and byte-level substring deduplication against a brute-force count of every window in the corpus."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm import excerpts, queries
from rooftally.llm.substring_dedup import remove_repeated_words
from rooftally.llm.suffix_array import SuffixArray
from rooftally.llm.suffix_dedup import remove_repeated_bytes, strip_repeated_text
from rooftally.operators import skew
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
    read_document_rows,
    make_invalid_id_rows,
    split_words,
)


def brute_force_remove_repeats(sequences, window_size):
    """Yield the removed spans and the remaining items for each sequence."""
    ngrams = [
        [
            items[start : start + window_size]
            for start in range(len(items) - window_size + 1)
        ]
        for items in sequences
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for items, doc_ngrams in zip(sequences, ngrams, strict=True):
        removed_mask = np.zeros(len(items), bool)
        for start, ngram in enumerate(doc_ngrams):
            removed_mask[start : start + window_size] |= counts[ngram] > 1
        runs = [
            list(run)
            for removed, run in groupby(range(len(items)), removed_mask.__getitem__)
            if removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], [
            item
            for item, removed in zip(items, removed_mask, strict=True)
            if not removed
        ]


def generate_binary_texts(separator):
    """Generate texts over a two-symbol alphabet, so anchors collide by chance and repeats of every length occur."""
    rng = random.Random(0)
    return [
        (3000 + n, separator.join(rng.choices("ab", k=rng.randrange(120))))
        for n in range(60)
    ]


@pytest.fixture(params=["calm", "crowded"])
def crowded(request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(excerpts, "CROWD", 2)
        monkeypatch.setattr(excerpts, "GROUP_BYTES", 20_000)
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    return request.param == "crowded"


@settings(deadline=None, max_examples=300)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 8])).map(
        b"".join
    )
)
def test_suffix_array_and_lcp_match_brute_force(text):
    suffix_array = SuffixArray(np.frombuffer(text, np.uint8))
    expected = sorted(text[start:] for start in range(len(text)))

    assert [text[start:] for start in suffix_array.order] == expected
    assert suffix_array.common_prefixes().tolist() == [
        len(commonprefix(pair)) for pair in pairwise([b"", *expected])
    ]


def test_remove_repeated_words_matches_brute_force(spark, crowded):
    (
        rows,
        window_size,
    ) = make_edge_case_rows() + make_invalid_id_rows() + generate_binary_texts(" "), (
        12 if crowded else 35
    )
    rows += [
        (n, f"{generate_text(n, n % 7)} #{n} {generate_text(size, size)}")
        for n, size in enumerate([34, 34, 35, 35], 4000)
    ]
    sequences = [tuple(split_words(text)) for _, text in rows]
    expected = [
        (doc_id, len(words), len(words) - len(remaining), spans, remaining)
        for (doc_id, _), words, (spans, remaining) in zip(
            rows,
            sequences,
            brute_force_remove_repeats(sequences, window_size),
            strict=True,
        )
    ]

    result_df = remove_repeated_words(make_documents_df(spark, rows), window_size)

    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            [*map(tuple, r.removed)],
            split_words(r.text),
        )
        for r in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert_extra_columns_preserved(result_df)


def test_remove_repeated_bytes_matches_brute_force(spark, crowded):
    (
        rows,
        window_size,
    ) = make_edge_case_rows() + make_invalid_id_rows() + generate_binary_texts(""), (
        22 if crowded else 200
    )
    digits = "".join(map(str, range(1000, 1200)))
    below_threshold = [f"<{digits[:199]}>", f"[{digits[:199]}]"]
    at_threshold = [f"({digits[300:500]}", digits[300:500]]
    across_documents = [digits[600:700], digits[700:], digits[600:]]
    rows += enumerate(below_threshold + at_threshold + across_documents, 4000)
    sequences = [(text or "").encode() for _, text in rows]
    expected = [
        (doc_id, len(text), len(text) - len(remaining), spans, bytes(remaining))
        for (doc_id, _), text, (spans, remaining) in zip(
            rows,
            sequences,
            brute_force_remove_repeats(sequences, window_size),
            strict=True,
        )
    ]

    result_df = remove_repeated_bytes(make_documents_df(spark, rows), window_size)

    actual = [
        (r.doc_id, r.n_bytes, r.n_removed, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert_extra_columns_preserved(result_df)


def test_strip_repeated_text_respects_utf8_character_boundaries(spark):
    passage = generate_text(1, 60)
    # In UTF-8, é and © share their last byte, and ñ and ö share their first byte.
    docs_df = make_documents_df(
        spark,
        enumerate([f"aé{passage}ñb", f"c©{passage}öd", passage, None, "", "clean"], 1),
    )

    stripped_df = strip_repeated_text(docs_df)

    assert dict(stripped_df.select("doc_id", "text").collect()) == {
        1: "ab",
        2: "cd",
        4: None,
        5: "",
        6: "clean",
    }
    assert stripped_df.columns == docs_df.columns


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
def test_handles_empty_input(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_repeated_byte_strings_query_matches_brute_force(spark, data_root):
    rows = read_document_rows(data_root / "sf0.001")
    texts = [text.encode() for _, text in rows]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            hashlib.sha256(bytes(remaining)).hexdigest(),
        )
        for (doc_id, _), text, (spans, remaining) in zip(
            rows, texts, brute_force_remove_repeats(texts, 200), strict=True
        )
    ]

    assert sorted(
        queries.repeated_byte_strings(spark, str(data_root / "sf0.001")).collect()
    ) == sorted(expected)
