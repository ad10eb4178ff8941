from __future__ import annotations

import base64
import hashlib
import sys
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rooftally.llm import queries
from rooftally.llm.bpe import ByteBpe, decode_documents, encode_documents
from rooftally.llm.piece_cache import PieceCache
from rooftally.llm.pretokenize import piece_bounds
from rooftally.llm.texts import to_ragged_bytes
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    read_document_rows,
    make_invalid_id_rows,
)

# The pre-tokenization regex published with the vocabulary.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def ranks() -> dict[bytes, int]:
    lines = Path(queries.tokenizer_path(queries.RANKS_FILE)).read_text().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


@cache
def library() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    )


@cache
def forgetful_encoder() -> ByteBpe:
    return ByteBpe(ranks(), cache_size=20)


def assert_matches_reference_tokenizer(texts: list[str]) -> None:
    ids, bounds = forgetful_encoder().encode(pa.array(texts, pa.string()))

    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == list(
        map(library().encode_ordinary, texts)
    )
    assert forgetful_encoder().decode(ids, bounds).to_pylist() == [
        text.encode() for text in texts
    ]


def test_pretokenizer_matches_regex_on_all_short_strings():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n'srelé1!", repeat=length)
    ]
    data, bounds = to_ragged_bytes(pa.array(texts))

    pieces = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(piece_bounds(data, bounds))
    ]

    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.text("ab \n'", max_size=200)
        | st.text("aé", min_size=40, max_size=120),
        max_size=5,
    )
)
def test_matches_tiktoken_on_arbitrary_text(texts):
    assert_matches_reference_tokenizer(texts)


@given(
    st.lists(
        st.lists(st.binary(max_size=2) | st.binary(max_size=6), unique=True), max_size=6
    ),
    st.integers(0, 9),
)
def test_bounded_cache_returns_correct_values_and_computes_only_misses(
    batches, capacity
):
    piece_cache = PieceCache(capacity, max_piece_bytes=4)
    miss_counts = []

    def double_pieces(pieces):
        miss_counts.append(len(pieces))
        return pa.array([2 * piece for piece in pieces.to_pylist()], pa.binary())

    all_pieces = list({piece for pieces in batches for piece in pieces} - {b""})
    for pieces in [*batches, all_pieces]:
        n_cached = len(piece_cache)
        assert piece_cache.recall(
            pa.array(pieces, pa.binary()), double_pieces
        ).to_pylist() == [2 * piece for piece in pieces]

    assert (
        miss_counts[-1] == len(all_pieces) - n_cached and len(piece_cache) <= capacity
    )


def test_matches_tiktoken_across_unicode_range():
    characters = [
        chr(code_point)
        for code_point in [*range(0x3100), *range(0xE000, sys.maxunicode, 37)]
    ]

    assert_matches_reference_tokenizer(
        ["".join(f"a{character}'s 1{character}'s " for character in characters)]
    )


def test_invalid_utf8_round_trips():
    # Synthetic, deliberately malformed UTF-8.
    texts = [b"ab\xff\xc3", b"\xa9 cd\xe2\x82"]

    assert (
        forgetful_encoder()
        .decode(*forgetful_encoder().encode(pa.array(texts)))
        .to_pylist()
        == texts
    )


def test_edge_case_documents_round_trip_with_correct_offsets(spark):
    rows = make_edge_case_rows() + make_invalid_id_rows()
    tokenizer = ByteBpe(ranks())

    result_df = decode_documents(
        encode_documents(make_documents_df(spark, rows), tokenizer), tokenizer
    )

    actual = result_df.collect()
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(rows)
    for row in actual:
        tokens = library().decode_tokens_bytes(row.token_ids)
        assert row.token_ids == library().encode_ordinary(row.text or "")
        assert row.token_offsets == np.cumsum([0, *map(len, tokens)])[:-1].tolist()
        assert row.decoded == (row.text or "").encode()
    assert_extra_columns_preserved(result_df)
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_offsets_locate_token_slice_and_detect_vocabulary_mismatch(spark):
    text = "Offsets lead back to the text"
    tokenizer = ByteBpe(ranks())
    encoded_df = encode_documents(make_documents_df(spark, [(1, text)]), tokenizer)
    sliced_df = encoded_df.select(
        *(F.slice(name, 3, 99).alias(name) for name in ("token_ids", "token_offsets"))
    )

    row = decode_documents(sliced_df, tokenizer).first()

    assert row.decoded.decode() == text[row.token_offsets[0] :]
    with pytest.raises(PythonException, match="another vocabulary"):
        decode_documents(
            encoded_df.withColumn("token_ids", F.reverse("token_ids")), tokenizer
        ).collect()


def test_bpe_round_trip_query_matches_tiktoken(spark, data_dir):
    def make_expected_row(doc_id, text):
        ids = library().encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    actual = queries.bpe_round_trip(spark, data_dir).collect()

    assert sort_rows(actual) == sort_rows(
        make_expected_row(*row) for row in read_document_rows(data_dir)
    )
