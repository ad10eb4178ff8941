"""On-disk format for a tokenised corpus: range-coded blocks of whole documents, sorted by ascending ``doc_id``.

``blocks/`` is a Parquet table with one row per block: its ``part`` (a range partition of ids), its token ``offset``
within that part, its documents' ``doc_ids`` and ``lengths``, and the encoded ``frame`` (see
:mod:`rooftally.llm.range_coder`). ``parts/`` holds each part's global token offset as ``part_start`` and is written
last. Files go through Spark's commit protocol, so failed or retried tasks cannot drop or duplicate blocks.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rooftally.llm.arrays import lengths_to_offsets, to_list_array, from_list_array
from rooftally.llm.bpe import ENCODING_CHUNK_BYTES, PieceEncoder, pack_token_ids
from rooftally.llm.range_coder import CorruptBlockError, decode_block, encode_block
from rooftally.llm.tasks import prepare_workers
from rooftally.llm.texts import (
    to_binary_array,
    to_ragged_bytes,
    iter_document_chunks,
    text_or_empty,
)
from rooftally.operators.numbering import running_total
from rooftally.plans.staging import lookup_join, pin
from rooftally.plans.storage import join_path

BLOCK_TOKENS = 1 << 21

# Per-word overhead in the tokenizers library exceeds the cost of the merges, so pieces are batched into one word,
# delimited by a control character that never merges. These are the delimiter byte and its byte-level vocabulary token.
_DIVIDER, _DIVIDER_TOKEN = 0x01, "ā"
_PIECES_PER_WORD = 64

# Frames are already compressed. Files are kept small because writers and readers buffer a whole file's frames.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "maxRecordsPerFile": "16",
}

_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "frame": pa.binary(),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)


class LibraryTokenizer(PieceEncoder):
    """Wraps any tokenizer file from the ``tokenizers`` library. Special-token strings are encoded as ordinary text.

    A plain byte-level BPE never merges across pieces, so it is only called for pieces missing from the cache.
    All other tokenizers encode whole texts.
    """

    def __init__(self, path: str, cache_size: int = 1_000_000) -> None:
        super().__init__(cache_size)
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_piece = _is_plain_byte_bpe(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_piece:
            return super().encode(texts)
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
            np.array(list(map(len, id_lists)))
        )

    def merge(self, pieces: pa.Array) -> pa.Array:
        data, bounds = to_ragged_bytes(pieces)
        data = np.insert(data, bounds[1:], _DIVIDER)
        bounds = bounds + np.arange(len(bounds))
        words = (
            to_binary_array(data, np.append(bounds[:-1:_PIECES_PER_WORD], len(data)))
            .view(pa.string())
            .to_pylist()
        )
        id_lists = (
            self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
            for word in words
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        id_bounds = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        return pack_token_ids(
            np.delete(ids, id_bounds[1:] - 1), id_bounds - np.arange(len(id_bounds))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._by_piece:
            tokenizer.pre_tokenizer, tokenizer.post_processor = (
                ByteLevel(add_prefix_space=False, use_regex=False),
                None,
            )
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: PieceEncoder,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write each text's ids and then ``end_id``. A ``folder`` that already holds token files is refused.

    A null or empty text is just the end id. A block ends with the document that fills it, so a very long text
    makes a longer block. Rows that share an id are all written, ordered by text, and rows without one come last.
    Other columns are ignored, and an empty table gives files without blocks.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for chunk in iter_document_chunks(
                pa.table(batch), 2 * ENCODING_CHUNK_BYTES
            ):
                ids, bounds = broadcast_tokenizer.value.encode(chunk["text"])
                terminated_ids = to_list_array(
                    np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
                )
                yield pa.table({"doc_id": chunk["doc_id"], "ids": terminated_ids})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for block in _iter_token_blocks(tokenize(batches), block_tokens):
            ids, bounds = from_list_array(block["ids"].combine_chunks())
            block_location = TaskContext.get().partitionId(), offset, len(ids)
            row = (
                *block_location,
                block["doc_id"].to_pylist(),
                np.diff(bounds),
                encode_block(ids),
            )
            yield pa.record_batch([[value] for value in row], schema=_BLOCK_SCHEMA)
            offset += len(ids)

    id_order = F.asc_nulls_last("doc_id")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    # Partition on a text prefix: range boundaries must stay small, but can still split rows that share an id.
    sorted_texts = texts.repartitionByRange(
        id_order, F.left("text", F.lit(64))
    ).sortWithinPartitions(id_order, "text")
    writer = sorted_texts.mapInArrow(
        encode_partition, from_arrow_schema(_BLOCK_SCHEMA)
    ).write.options(**_WRITE_OPTIONS)
    writer.parquet(join_path(folder, "blocks"))

    part_sizes = (
        _read_blocks(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    running_total(
        part_sizes, ["part"], F.col("part_tokens"), "part_start"
    ).write.parquet(join_path(folder, "parts"))


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode and validate every block. Corrupt blocks raise :class:`~rooftally.llm.range_coder.CorruptBlockError`.

    Returns each document's ``doc_id``, its ``start`` offset in the global token stream, ``n_tokens``, ``ids_crc32``
    (over the ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``token_ids`` including the end id.
    """
    schema = (
        _SUMMARY_SCHEMA.append(pa.field("token_ids", pa.list_(pa.int32())))
        if with_ids
        else _SUMMARY_SCHEMA
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids, bounds = decode_block(block["frame"]), lengths_to_offsets(
                np.array(block["lengths"])
            )
            if len(ids) != bounds[-1] or block["part_start"] is None:
                raise CorruptBlockError("a block does not match its index")
            columns = {
                "doc_id": block["doc_ids"],
                "start": block["part_start"] + block["offset"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)
                ],
                "token_ids": to_list_array(ids.view(np.int32), bounds),
            }
            yield pa.record_batch(columns, schema=schema)

    prepare_workers(spark)
    parts = pin(spark.read.parquet(join_path(folder, "parts")))
    return lookup_join(_read_blocks(spark, folder), parts, ["part"]).mapInArrow(
        decode_partition, from_arrow_schema(schema)
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        join_path(folder, "blocks")
    )


def _iter_token_blocks(
    tables: Iterator[pa.Table], block_tokens: int
) -> Iterator[pa.Table]:
    buffer = None
    for table in tables:
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        ends = np.cumsum(
            np.concatenate([chunk.value_lengths() for chunk in buffer["ids"].chunks]),
            dtype=np.int64,
        )
        while (last_row := np.searchsorted(ends, block_tokens)) < len(ends):
            yield buffer[: last_row + 1]
            buffer, ends = buffer[last_row + 1 :], ends[last_row + 1 :] - ends[last_row]
    if buffer:
        yield buffer


def _is_plain_byte_bpe(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if _DIVIDER_TOKEN in token]
        == [_DIVIDER_TOKEN]
        and all(token["special"] for token in definition["added_tokens"])
    )
