"""Length-bucketed training batches with minimal padding.

Documents are split into sequences of bounded length, so the length histogram stays small regardless of corpus
size. Bucket boundaries are chosen by dynamic programming over that histogram. Within a bucket, every sequence is
padded to the boundary, and each batch holds as many sequences as fit the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import lengths_to_offsets
from rooftally.llm.bpe import ByteBpe, token_count
from rooftally.llm.tasks import stage
from rooftally.operators.numbering import range_partitioned_running_total
from rooftally.plans.staging import release_stages

MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 65_536


def pack_documents(docs: DataFrame, vocabulary: ByteBpe, **limits: int) -> DataFrame:
    """Run :func:`plan_batches` on each text's token count plus one end token, which null and empty texts also get."""
    n_tokens = token_count(docs.sparkSession, vocabulary) + 1
    return plan_batches(docs.select("doc_id", n_tokens.alias("n_tokens")), **limits)


def plan_batches(
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Split documents, given as (``doc_id``, ``n_tokens``) rows, into sequences and assign each to a batch slot.

    Returns one row per sequence: ``doc_id``, ``token_start`` and ``n_tokens`` within the document, ``bucket``,
    ``padded_length``, and ``batch_id`` and ``slot``, which are zero-based and contiguous. Only a bucket's last batch
    can be partial. Sequences are shuffled deterministically by hash, independent of the partitioning.

    A long document becomes several sequences, and a null, zero or negative length one empty sequence. Duplicate
    rows and rows with a null id each get their own slots. Other columns are ignored, and an empty table returns no rows.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and the token budget must hold a sequence of the maximum length"
        )
    totals = stage(
        lengths.selectExpr(
            "CAST(doc_id AS BIGINT)", "greatest(CAST(n_tokens AS BIGINT), 0) AS total"
        )
    )
    sequences = totals.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(total - 1, 0), {max_length}L)) AS token_start",
    ).selectExpr(
        "doc_id",
        "token_start",
        f"CAST(least(total - token_start, {max_length}) AS INT) AS n_tokens",
    )

    histogram = np.zeros(max_length + 1, np.int64)
    for length, count in (
        sequences.groupBy(F.greatest("n_tokens", F.lit(1))).count().collect()
    ):
        histogram[length] = count
    boundaries = np.array(optimal_boundaries(histogram, buckets) or [max_length])
    batch_sizes = token_budget // boundaries
    bucket_sizes = np.diff(np.cumsum(histogram)[boundaries], prepend=0)
    batch_offsets = lengths_to_offsets(-(-bucket_sizes // batch_sizes))

    bucket = F.size(
        F.filter(
            F.lit(boundaries.tolist()), lambda boundary: boundary < F.col("n_tokens")
        )
    )
    bucketed = sequences.withColumns(
        {"bucket": bucket, "ticket": F.xxhash64("doc_id", "token_start")}
    )
    sort_columns = ["ticket", "doc_id", "token_start", "n_tokens"]
    numbered = range_partitioned_running_total(
        bucketed, sort_columns, F.lit(1), "place", by=["bucket"]
    )
    release_stages(totals)
    return numbered.withColumn("capacity", _lookup_by_bucket(batch_sizes)).select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        _lookup_by_bucket(boundaries).alias("padded_length"),
        (_lookup_by_bucket(batch_offsets) + F.expr("place DIV capacity")).alias(
            "batch_id"
        ),
        (F.col("place") % F.col("capacity")).cast("int").alias("slot"),
    )


def fill_batches(
    plan: DataFrame, encoded: DataFrame, end_id: int, pad_id: int
) -> DataFrame:
    """Build the batches planned by :func:`pack_documents` from each document's ``token_ids``. Ids must be unique.

    Returns ``batch_id`` and, in slot order, ``doc_ids``, the unpadded ``lengths`` and the matrix ``token_ids``.
    """
    tokens = encoded.selectExpr(
        "doc_id", f"array_append(coalesce(token_ids, array()), {end_id}) AS ids"
    )
    padded = f"concat(slice(ids, token_start + 1, n_tokens), array_repeat({pad_id}, padded_length - n_tokens))"
    return (
        plan.join(tokens, "doc_id")
        .selectExpr(
            "batch_id", f"struct(slot, doc_id, n_tokens, {padded} AS ids) AS entry"
        )
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .selectExpr(
            "batch_id",
            "entries.doc_id AS doc_ids",
            "entries.n_tokens AS lengths",
            "entries.ids AS token_ids",
        )
    )


def optimal_boundaries(histogram: np.ndarray, buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimize padding, given a histogram of sequence lengths."""
    lengths = np.flatnonzero(histogram)
    cumulative_counts = lengths_to_offsets(histogram[lengths])
    buckets = min(buckets, len(lengths))
    # cost[b, j] is the minimum padded token count for the j shortest lengths in b buckets; the last starts at split[b, j].
    cost = np.full((buckets + 1, len(lengths) + 1), 2**62)
    cost[0, 0] = 0
    split = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], split[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    boundaries, end = [], len(lengths)
    for n_buckets in range(buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = split[n_buckets, end]
    return boundaries[::-1]


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return F.lit(values.tolist())[F.col("bucket")]
