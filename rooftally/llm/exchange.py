"""Distributed counting of 64-bit fingerprints, without materializing a Spark row per fingerprint.

Each shard pre-aggregates its fingerprints and sends one packed row (a message) to each bucket (a fingerprint range).
Even a hot fingerprint therefore costs only one entry per shard, and buckets are about the same size as shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rooftally.llm.arrays import FingerprintIndex, count_distinct, find_run_offsets
from rooftally.llm.tasks import Shards, stage
from rooftally.llm.texts import iter_document_chunks

# Maps a batch of texts to one or more fingerprint arrays, called channels.
Fingerprinter = Callable[[pa.Array], Iterable[np.ndarray]]

_MESSAGE_SCHEMA = pa.schema(
    {"shard": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
)
_ROUTED_MESSAGE_SCHEMA = pa.schema(
    [*_MESSAGE_SCHEMA, ("bucket", pa.int32()), ("channel", pa.int32())]
)


def partition_fingerprint_counts(
    shards: Shards, fingerprinter: Fingerprinter
) -> DataFrame:
    """Count each shard's fingerprints and pack them into one message per bucket, partitioned by their high 32 bits."""
    n_buckets = shards.count

    def build_messages(docs: pa.Table) -> pa.Table:
        messages = []
        for channel, parts in enumerate(
            zip(
                *(fingerprinter(chunk["text"]) for chunk in iter_document_chunks(docs)),
                strict=True,
            )
        ):
            keys, counts = count_distinct(np.concatenate(parts))
            targets, columns = _pack_messages(
                (keys >> 32) * n_buckets >> 32, keys, counts
            )
            source = {
                "shard": [docs["shard"][0].as_py()] * len(targets),
                "channel": [channel] * len(targets),
            }
            messages.append(
                pa.table(
                    {"bucket": targets, **source, **columns}, _ROUTED_MESSAGE_SCHEMA
                )
            )
        return pa.concat_tables(messages)

    return shards.apply(build_messages, _ROUTED_MESSAGE_SCHEMA)


def reduce_by_bucket(
    shards: Shards,
    messages: DataFrame,
    reducer: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Group messages by bucket and apply ``reducer`` to each group."""
    return shards.group(messages, "bucket").applyInArrow(
        reducer, from_arrow_schema(schema)
    )


def lookup_fingerprints(
    shards: Shards, messages: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Join fingerprints to the ``key`` of a large table and return messages with each shard's matching ``value``s."""

    def lookup_bucket(requests: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        keys = unpack_messages(requests)[0]
        lookup_keys = lookup_rows["key"].to_numpy().view(np.uint64)
        order = np.argsort(lookup_keys)
        slots = FingerprintIndex(lookup_keys[order]).find(keys)
        hits = np.flatnonzero(slots >= 0)
        return _build_replies(
            requests,
            hits,
            keys[hits],
            lookup_rows["value"].to_numpy()[order[slots[hits]]],
        )

    bucket = F.expr(f"int(shiftrightunsigned(key, 32) * {shards.count} >> 32)")
    cogrouped = shards.group(messages, "bucket").cogroup(
        shards.group(lookup_df.withColumn("bucket", bucket), "bucket")
    )
    return stage(
        cogrouped.applyInArrow(lookup_bucket, from_arrow_schema(_MESSAGE_SCHEMA))
    )


def find_repeated_fingerprints(
    shards: Shards, fingerprinter: Fingerprinter, indexed: bool = False
) -> DataFrame:
    """Return messages with each shard's fingerprints that occur more than once in the corpus, and their total counts.

    With ``indexed``, the fingerprinter's second channel is an index, and only fingerprints found in it are reported.
    """

    def count_repeats(messages: pa.Table) -> pa.Table:
        probes = messages.filter(pc.equal(messages["channel"], 0))
        keys, counts = unpack_messages(probes)
        if indexed:
            candidates = unpack_messages(
                messages.filter(pc.equal(messages["channel"], 1))
            )[0]
        else:
            distinct_keys, shard_counts = count_distinct(keys)
            candidates = np.concatenate(
                [distinct_keys[shard_counts > 1], keys[counts > 1]]
            )
        slots = FingerprintIndex(count_distinct(candidates)[0]).find(keys)
        hits = np.flatnonzero(slots >= 0)
        totals = np.bincount(slots[hits], counts[hits]).astype(np.int64)[slots[hits]]
        return _build_replies(
            probes, hits[totals > 1], keys[hits[totals > 1]], totals[totals > 1]
        )

    return stage(
        reduce_by_bucket(
            shards,
            partition_fingerprint_counts(shards, fingerprinter),
            count_repeats,
            _MESSAGE_SCHEMA,
        )
    )


class FingerprintLookup:
    """A fingerprint-to-value map built from the reply messages of one shard."""

    def __init__(self, messages: pa.Table, default: int) -> None:
        keys, values = unpack_messages(messages)
        order = np.argsort(keys, kind="stable")
        self._index = FingerprintIndex(keys[order])
        self._numbers = np.append(values[order], default)

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the value of each fingerprint, or the default if it is missing."""
        return self._numbers[self._index.find(fingerprints)]


def unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into fingerprint and count arrays, concatenated in message order."""

    def decode_column(column: str) -> np.ndarray:
        byte_planes = [
            np.frombuffer(packed, np.uint8).reshape(8, -1)
            for packed in [b"", *messages[column].to_pylist()]
        ]
        return np.concatenate(byte_planes, axis=1).T.ravel().view("<u8")

    return decode_column("keys"), decode_column("counts").view(np.int64)


def _build_replies(
    requests: pa.Table, entry_indices: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Build reply messages addressed to the shards that sent the given request entries."""
    source_shards = np.repeat(
        requests["shard"].to_numpy(), pc.binary_length(requests["keys"]).to_numpy() // 8
    )
    targets, columns = _pack_messages(source_shards[entry_indices], keys, values)
    return pa.table({"shard": targets, **columns}, _MESSAGE_SCHEMA)


def _pack_messages(
    targets: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, dict[str, list[bytes]]]:
    """Pack one message per run of equal targets. Values are split into byte planes, which Spark compresses well."""
    run_offsets = find_run_offsets(targets)

    def to_byte_planes(values: np.ndarray) -> list[bytes]:
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        return [
            value_bytes[start:end].T.tobytes() for start, end in pairwise(run_offsets)
        ]

    return targets[run_offsets[:-1]], {
        "keys": to_byte_planes(keys),
        "counts": to_byte_planes(counts),
    }
