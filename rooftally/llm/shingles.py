"""Word shingle sets for documents, reduced to the fields needed by a similarity join."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rooftally.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    rolling_fingerprints,
)
from rooftally.llm.exchange import FingerprintLookup, find_repeated_fingerprints
from rooftally.llm.tasks import Shards, stage
from rooftally.llm.texts import Words, iter_document_chunks
from rooftally.plans.staging import release_stages

DIGEST_COLUMNS = ["set_high", "set_low"]

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        **dict.fromkeys(DIGEST_COLUMNS, pa.int64()),
        "shared": pa.list_(pa.int64()),
        "frequencies": pa.list_(pa.int64()),
    }
)


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold_percent: int
) -> DataFrame:
    """Materialize a table with each document's ``doc_id`` and the ``size`` of its shingle set.

    A set can reach ``threshold_percent`` similarity only if at least that share of it occurs in other documents.
    Each such candidate gets a digest, identical for identical sets, and lists its ``shared`` shingles as 64-bit
    fingerprints, rarest first. ``frequencies`` holds the document frequencies of a prefix of that list, whose
    length is the number of shared shingles beyond the required minimum, plus two. All other sets have a null
    digest and empty lists.
    """
    shards = Shards.of(docs)
    counts_df = find_repeated_fingerprints(
        shards, lambda texts: [distinct_shingles(texts, shingle_size)[0]]
    )

    def build_shard_sets(shard: pa.Table, shard_counts: pa.Table) -> pa.Table:
        counts = FingerprintLookup(shard_counts, default=1)
        return pa.Table.from_batches(
            [
                _build_shingle_set_batch(chunk, counts, shingle_size, threshold_percent)
                for chunk in iter_document_chunks(shard)
            ],
            _SHINGLE_SET_SCHEMA,
        )

    sets_df = stage(shards.apply_with(counts_df, build_shard_sets, _SHINGLE_SET_SCHEMA))
    release_stages(counts_df)
    return sets_df


def distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of each text's distinct ASCII-lowercased word shingles as a ragged array.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words. A text without words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    padded = np.insert(words.fingerprints(), np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(lengths + padding - shingle_size + 1, 0)
    shingles = rolling_fingerprints(padded, shingle_size)[
        concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    ]

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _build_shingle_set_batch(
    docs: pa.RecordBatch,
    counts: FingerprintLookup,
    shingle_size: int,
    threshold_percent: int,
) -> pa.RecordBatch:
    shingles, offsets = distinct_shingles(docs["text"], shingle_size)
    frequencies = counts.of(shingles)
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    overlap_slack = n_shared + -threshold_percent * sizes // 100
    is_candidate = (
        (sizes > 0) & (overlap_slack >= 0) & np.asarray(docs["doc_id"].is_valid())
    )

    shared_offsets = lengths_to_offsets(n_shared * is_candidate)
    order = np.empty(shared_offsets[-1], np.int64)
    digests = np.zeros((len(DIGEST_COLUMNS), len(docs)), np.int64)
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        order[shared_offsets[row] : shared_offsets[row + 1]] = (
            row_slice.start
            + np.argsort(frequencies[row_slice], kind="stable")[-n_shared[row] :]
        )
        digests[:, row] = np.frombuffer(
            hashlib.blake2b(shingles[row_slice], digest_size=16).digest(), np.int64
        )

    prefix_lengths = np.minimum(overlap_slack + 2, n_shared) * is_candidate
    columns = {
        "doc_id": docs["doc_id"],
        "size": sizes,
        **{
            name: pa.array(digest_half, mask=~is_candidate)
            for name, digest_half in zip(DIGEST_COLUMNS, digests, strict=True)
        },
        "shared": to_list_array(shingles[order].view(np.int64), shared_offsets),
        "frequencies": to_list_array(
            frequencies[order[concat_ranges(shared_offsets[:-1], prefix_lengths)]],
            lengths_to_offsets(prefix_lengths),
        ),
    }
    return pa.record_batch(columns, schema=_SHINGLE_SET_SCHEMA)
