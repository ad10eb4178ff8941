"""Byte-level BPE encoding and decoding from a merge-rank file. Both are map-only: no text is shuffled.

Each chunk of texts is pre-tokenized into pieces, and each distinct piece is looked up in a cache that persists for
as long as the Python worker serves the job. Only cache misses are merged, in vectorized passes that each merge one
pair per piece.
"""

from __future__ import annotations

import base64
import heapq
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    FingerprintIndex,
    lengths_to_offsets,
    to_list_array,
    from_list_array,
    offsets_to_row_indices,
    mix64,
)
from rooftally.llm.piece_cache import PieceCache
from rooftally.llm.pretokenize import piece_bounds
from rooftally.llm.tasks import apply_in_chunks
from rooftally.llm.texts import (
    CHUNK_BYTES,
    to_bytes_list,
    to_binary_array,
    to_ragged_bytes,
    text_or_empty,
)

# Larger chunks have a higher share of duplicate pieces, so deduplication saves more work.
ENCODING_CHUNK_BYTES = 2 * CHUNK_BYTES

# Longer pieces are rare. They bypass the cache and use a heap, because the vectorized merge would be quadratic.
_SHORT_PIECE_BYTES = 48
_NO_MERGE = 2**31 - 1


class PieceEncoder(ABC):
    """Base class for encoders that tokenize piece by piece, caching the ids of up to ``cache_size`` pieces."""

    def __init__(self, cache_size: int) -> None:
        self._cache_size = cache_size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a ragged array of token ids, returned as ``(ids, row_offsets)``."""
        data, text_offsets = to_ragged_bytes(texts)
        piece_offsets = piece_bounds(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        packed_ids, packed_offsets = to_ragged_bytes(
            self._cache.recall(pieces.dictionary, self.merge).take(pieces.indices)
        )
        return (
            packed_ids.view(np.int32),
            packed_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )

    @abstractmethod
    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed as 32-bit integers."""

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._cache_size, _SHORT_PIECE_BYTES)


class ByteBpe(PieceEncoder):
    """Byte-level BPE tokenizer whose token ids are merge ranks. The lowest-ranked pair merges first, leftmost on ties."""

    def __init__(self, ranks: dict[bytes, int], cache_size: int = 100_000) -> None:
        super().__init__(cache_size)
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merge(self, pieces: pa.Array) -> pa.Array:
        is_long = pc.greater(pc.binary_length(pieces), _SHORT_PIECE_BYTES)
        long_piece_ids = pa.array(
            list(map(self._merge_by_heap, to_bytes_list(pieces.filter(is_long)))),
            pa.binary(),
        )
        return pc.replace_with_mask(
            self._merge_in_lockstep(pc.if_else(is_long, b"", pieces)),
            is_long,
            long_piece_ids,
        )

    def offsets(self, ids: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each token in a ragged array, relative to the start of its text."""
        starts = lengths_to_offsets(self._token_lengths.take(ids))
        return (
            starts[:-1] - np.repeat(starts[row_offsets[:-1]], np.diff(row_offsets))
        ).astype(np.int32)

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Decode each row of a ragged array of token ids to bytes."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        data, starts = to_ragged_bytes(tokens)
        return to_binary_array(data, starts[row_offsets])

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.diff(to_ragged_bytes(self._tokens.fill_null(b""))[1])

    @cached_property
    def _pairs(self) -> tuple[FingerprintIndex, np.ndarray]:
        """The merge table: an index of all token pairs that concatenate to a token, and the merged token ids."""
        ranks = self._ranks
        merge_rules = (
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        left, right, merged_ids = np.fromiter(merge_rules, (np.int64, 3)).T
        keys = _hash_pairs(left, right)
        order = np.argsort(keys)
        return FingerprintIndex(keys[order]), np.append(merged_ids[order], _NO_MERGE)

    def _merged_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        index, merged_ids = self._pairs
        return merged_ids[index.find(_hash_pairs(left, right))]

    def _merge_in_lockstep(self, pieces: pa.Array) -> pa.Array:
        data, piece_offsets = to_ragged_bytes(pieces)
        # Insert a sentinel before each piece and after the last so that no merge crosses a piece boundary.
        ids = np.insert(self._byte_ids[data], piece_offsets, _NO_MERGE)
        positions = np.arange(len(ids) - 1)
        sizes = np.diff(piece_offsets) + 1
        ranks = self._merged_ids(ids[:-1], ids[1:])
        while len(sizes):
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), lengths_to_offsets(sizes)[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            pair_idx = best_pairs[can_merge] & 0xFFFFFFFF
            merged_ids = best_pairs[can_merge] >> 32
            ids[positions[pair_idx]], ids[positions[pair_idx + 1]] = merged_ids, -1
            ranks[pair_idx - 1] = self._merged_ids(
                ids[positions[pair_idx - 1]], merged_ids
            )
            ranks[pair_idx] = self._merged_ids(
                merged_ids, ids[positions.take(pair_idx + 2, mode="wrap")]
            )
            is_active = np.repeat(can_merge, sizes)
            is_active[pair_idx + 1] = False
            positions = positions.compress(is_active)
            ranks = ranks.compress(is_active)
            sizes = sizes[can_merge] - 1
        ids = ids[ids >= 0]
        sentinel_idx = np.flatnonzero(ids == _NO_MERGE)
        return pack_token_ids(
            np.delete(ids, sentinel_idx), sentinel_idx - np.arange(len(sentinel_idx))
        )

    def _merge_by_heap(self, piece: bytes) -> bytes:
        size = len(piece)
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int, middle: int, end: int) -> None:
            if (
                start >= 0
                and end <= size
                and (rank := self._ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size):
            push_candidate(start, start + 1, start + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_ends[start] == middle and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start], start, end)
                push_candidate(start, end, token_ends[end])
        return np.int32(
            [
                self._ranks[piece[start:end]]
                for start, end in enumerate(token_ends[:size])
                if end
            ]
        ).tobytes()


def pack_token_ids(ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack each row of a ragged array of token ids into a binary value of 32-bit integers."""
    return to_binary_array(ids.astype(np.int32).view(np.uint8), 4 * row_offsets)


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the byte offset of each token in the UTF-8 text.

    Rows are encoded independently, regardless of id, and a null or empty text yields no tokens. There are no
    special tokens: a string such as ``<|endoftext|>`` is encoded as ordinary text. Texts are never truncated.
    Existing columns with either output name are overwritten, all others are preserved, and empty input returns
    no rows.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        ids, row_offsets = tokenizer_bc.value.encode(texts)
        columns = [
            to_list_array(ids, row_offsets),
            to_list_array(tokenizer_bc.value.offsets(ids, row_offsets), row_offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "offsets"])

    result_type = "ids array<int>, offsets array<int>"
    tokens = apply_in_chunks(
        docs.sparkSession,
        encode,
        result_type,
        text_or_empty(),
        chunk_size=ENCODING_CHUNK_BYTES,
    )
    return docs.withColumns(
        {"token_ids": tokens["ids"], "token_offsets": tokens["offsets"]}
    )


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``. A null list decodes to empty bytes.

    The ids may be any slice of a document's tokens. If ``token_offsets`` is present, each token's length must match
    the distance to the next offset, which detects ids from a different vocabulary. An offset mismatch or an unknown
    id raises an error.
    """
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(token_ids: pa.Array, token_offsets: pa.Array | None = None) -> pa.Array:
        ids, row_offsets = from_list_array(token_ids)
        if token_offsets is not None:
            stored_offsets = from_list_array(token_offsets)[0]
            if not np.array_equal(
                stored_offsets
                - stored_offsets[row_offsets[offsets_to_row_indices(row_offsets)]],
                tokenizer_bc.value.offsets(ids, row_offsets),
            ):
                raise ValueError(
                    "the tokens do not fit their offsets; they come from another vocabulary"
                )
        return tokenizer_bc.value.decode(ids, row_offsets)

    columns = (
        ["token_ids", "token_offsets"]
        if "token_offsets" in encoded_df.columns
        else ["token_ids"]
    )
    decoded = apply_in_chunks(
        encoded_df.sparkSession,
        decode,
        "binary",
        *map(F.col, columns),
        chunk_size=CHUNK_BYTES // 4,
    )
    return encoded_df.withColumn("decoded", decoded)


def token_count(spark: SparkSession, tokenizer: ByteBpe) -> Column:
    """Count the tokens in the ``text`` column without transferring token ids out of the Python worker."""
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(tokenizer_bc.value.encode(texts)[1]))

    return apply_in_chunks(
        spark, count_tokens, "long", text_or_empty(), chunk_size=ENCODING_CHUNK_BYTES
    )


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64((left << 32 | right).view(np.uint64))
