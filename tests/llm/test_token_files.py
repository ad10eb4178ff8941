from __future__ import annotations

import sys
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from rooftally.llm import pretokenize, queries, token_files
from rooftally.llm.pretokenize import CharClass
from rooftally.llm.range_coder import CorruptBlockError, decode_block, encode_block
from rooftally.llm.token_files import (
    LibraryTokenizer,
    read_token_files,
    write_token_files,
)
from rooftally.session import session_settings
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    read_document_rows,
    make_invalid_id_rows,
)


def encode_with_reference_tokenizer(name: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def expected_documents(rows) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    encoded = encode_with_reference_tokenizer(
        queries.TOKENIZER_FILE, [text or "" for _, text in sorted_rows]
    )
    documents, start = [], 0
    for (doc_id, _), ids in zip(sorted_rows, encoded, strict=True):
        documents.append(
            (
                doc_id,
                start,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 0], "<u4")),
                [*ids, 0],
            )
        )
        start += len(ids) + 1
    return documents


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 3) | st.integers(0, 300_000), max_size=150))
def test_encode_decode_block_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, np.int64))).tolist() == ids


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    noise = rng.integers(0, 64, (2, 100_003))
    successor = rng.permutation(64) + 64
    ids_by_expected_bits = {
        6.3: noise[0],
        0.3: np.zeros(100_000, int),
        3.6: np.column_stack([noise[0], successor[noise[0]]]).ravel(),
        5.6: np.column_stack(
            [noise[0], noise[1] + 64, (noise[0] ^ noise[1]) + 128]
        ).ravel(),
    }

    for bits_per_id, ids in ids_by_expected_bits.items():
        frame = encode_block(ids)
        assert np.array_equal(decode_block(frame), ids)
        assert 8 * len(frame) < (bits_per_id + 0.2) * len(ids)


def test_decode_block_detects_corruption():
    frame = encode_block(np.arange(40))
    # Synthetic corruption: flip one bit at each byte offset.
    bit_flipped_frames = [
        frame[:i] + bytes([frame[i] ^ 1]) + frame[i + 1 :] for i in range(len(frame))
    ]

    for corrupt_frame in [b"", frame[:-1], frame + b"\0", *bit_flipped_frames]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_frame)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_tokenizer_matches_reference_tokenizer(name):
    characters = map(chr, [*range(0x3100), *range(0xE000, 0x110000, 101)])
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        "".join(f"a{c}'s 1{c}'s {c} " for c in characters)
    ]

    ids, offsets = LibraryTokenizer(queries.tokenizer_path(name), cache_size=50).encode(
        pa.array(texts)
    )

    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == encode_with_reference_tokenizer(name, texts)


@pytest.mark.parametrize(
    ("kind", "member"),
    [(CharClass.LETTER, "a"), (CharClass.DIGIT, "1"), (CharClass.SYMBOL, "!")],
)
def test_character_classes_match_reference_pre_tokenizer(kind, member):
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    class_chars = member + "".join(
        map(
            chr,
            code_points[pretokenize._build_character_tables()[0][code_points] == kind],
        )
    )

    pre_tokenizer = Tokenizer.from_file(
        queries.tokenizer_path(queries.TOKENIZER_FILE)
    ).pre_tokenizer

    assert len(pre_tokenizer.pre_tokenize_str(class_chars)) == 1


def test_token_files_round_trip_partitioned_edge_cases_and_empty_input(spark, tmp_path):
    rows = make_edge_case_rows() + make_invalid_id_rows()
    tokenizer = LibraryTokenizer(queries.tokenizer_path(queries.TOKENIZER_FILE))

    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        write_token_files(
            make_documents_df(spark, rows),
            str(tmp_path),
            tokenizer,
            end_id=0,
            block_tokens=3000,
        )

    blocks = pq.read_table(Path(tmp_path, "blocks"))
    assert len(blocks) > len(blocks["part"].unique()) == 3
    assert read_token_files(spark, str(tmp_path)).orderBy(
        "start"
    ).collect() == expected_documents(rows)

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), tokenizer, end_id=0
        )
    write_token_files(
        make_documents_df(spark, []), str(tmp_path / "none"), tokenizer, end_id=0
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_task_retry_after_partial_write_does_not_duplicate_blocks(
    spark, tmp_path, monkeypatch
):
    block_sizes = []

    def flaky_encode_block(ids):
        block_sizes.append(len(ids))
        if len(block_sizes) == 20 and TaskContext.get().attemptNumber() == 0:
            raise OSError("staged loss of a worker")
        return encode_block(ids)

    monkeypatch.setattr(token_files, "encode_block", flaky_encode_block)
    rows = [*enumerate(["two words"] * 60)]
    tokenizer = LibraryTokenizer(queries.tokenizer_path(queries.TOKENIZER_FILE))

    write_token_files(
        make_documents_df(spark, rows),
        str(tmp_path),
        tokenizer,
        end_id=0,
        block_tokens=5,
    )

    assert read_token_files(spark, str(tmp_path)).orderBy(
        "start"
    ).collect() == expected_documents(rows)


def test_round_trip_query_matches_reference_on_stored_documents(spark, data_dir):
    actual = queries.token_file_round_trip(spark, data_dir).collect()

    assert sorted(actual) == [
        row[:4] for row in expected_documents(read_document_rows(data_dir))
    ]
