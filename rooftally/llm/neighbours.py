"""Exact top-k nearest neighbour search, using one KD-tree per shard of vectors.

Queries are processed in blocks. Each block first searches the tree of its home shard, and the k-th best scores found
there serve as the initial pruning thresholds for all other trees.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.arrays import from_list_array, concat_ranges, offsets_to_row_indices
from rooftally.llm.kd_tree import METRICS, KdTree, QueryBlock
from rooftally.llm.tasks import prepare_workers, stage
from rooftally.plans.staging import temporary_stages

# Maximum vector components per shard and per query block. Approximate, because rows are hash partitioned.
SHARD_COMPONENTS = 1 << 20
BLOCK_COMPONENTS = 1 << 16

# A search stores one bound per query and node, so the number of low-dimensional vectors must be capped as well.
SHARD_VECTORS = 1 << 16
BLOCK_QUERIES = 1 << 11


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, metric: str = "inner_product"
) -> DataFrame:
    """Return the ``k`` highest-scoring vectors for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``. The score is the ``inner_product`` or, for ``euclidean``, the
    negated squared distance. It is an exact long if both tables hold integers, which must then be small enough
    not to overflow it, and a double otherwise. Ties go to the smaller id, and a query never matches its own id.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Short and empty vectors are
    zero-padded. Rows that share an id are deduplicated to the smallest vector. A query returns fewer than ``k``
    rows if there are fewer candidates, and an empty table returns none. Other columns are ignored.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(
            f"k must be positive and the metric one of {', '.join(METRICS)}"
        )
    spark = vectors.sparkSession
    prepare_workers(spark)
    integral = all(
        dict(df.dtypes)["embedding"].endswith("int>") for df in (vectors, queries)
    )
    numeric_type = "long" if integral else "double"

    with temporary_stages() as keep:
        vectors, queries = _prepare_vectors(vectors, numeric_type), _prepare_vectors(
            queries, numeric_type
        )
        (n_vectors, *vector_stats), (n_queries, *query_stats) = _compute_vector_stats(
            vectors
        ), _compute_vector_stats(queries)
        dimensions, magnitude = map(max, vector_stats, query_stats)
        as_matrix = partial(
            _to_matrix,
            dimensions=dimensions,
            dtype=_choose_exact_dtype(integral, dimensions, magnitude),
        )
        vectors_per_shard = min(SHARD_COMPONENTS / dimensions, SHARD_VECTORS)
        queries_per_block = min(BLOCK_COMPONENTS / dimensions, BLOCK_QUERIES)
        n_shards = max(
            math.ceil(n_vectors / vectors_per_shard),
            spark.sparkContext.defaultParallelism,
        )
        n_blocks = max(math.ceil(n_queries / queries_per_block), 1)

        trees = _packed(vectors, n_shards, lambda rows: KdTree(*as_matrix(rows))).toDF(
            "shard", "tree"
        )
        blocks = _packed(
            queries, n_blocks, lambda rows: QueryBlock(*as_matrix(rows), k, metric)
        ).toDF("home", "block")
        assigned_blocks = blocks.withColumn(
            "home", F.col("home") % n_shards
        ).withColumn("shard", F.col("home"))
        seeded_blocks = stage(
            assigned_blocks.join(trees, "shard", "left").mapInArrow(
                _search_home_shards, "home int, block binary"
            )
        )
        visits = seeded_blocks.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        )
        candidates = (
            visits.repartitionById(n_shards, "shard")
            .join(
                trees.repartitionById(n_shards, "shard").hint("shuffle_hash"), "shard"
            )
            .mapInArrow(
                partial(_search_remaining_shards, integral=integral),
                f"query_id long, vec_id long, score {numeric_type}",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return keep(
            stage(
                candidates.select(
                    "query_id", rank.alias("rank"), "vec_id", "score"
                ).filter(F.col("rank") <= k)
            )
        )


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(embedding AS array<{numeric_type}>)"
    )
    by_id = typed.filter(f"vec_id IS NOT NULL AND {is_finite}").groupBy("vec_id")
    return stage(by_id.agg(F.min("embedding").alias("embedding")))


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    max_abs = "greatest(double(array_max(embedding)), -double(array_min(embedding)))"
    return df.selectExpr(
        "count(*)", "greatest(max(size(embedding)), 1)", f"greatest(max({max_abs}), 0D)"
    ).first()


def _choose_exact_dtype(integral: bool, dimensions: int, magnitude: float) -> type:
    """Prefer float64, which multiplies fastest and is exact for integer scores below 2^53; otherwise use int64."""
    max_score = 4 * dimensions * magnitude * magnitude
    if integral and max_score >= 2**63:
        raise ValueError(
            "the scores of these integer vectors could overflow a long; cast them to doubles"
        )
    return np.int64 if integral and max_score >= 2**53 else np.float64


def _to_matrix(
    rows: pa.Table, dimensions: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = from_list_array(rows["embedding"].combine_chunks())
    ids = rows["vec_id"].to_numpy()
    matrix = np.zeros((len(rows), dimensions), dtype)
    matrix[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = values
    return ids, matrix


def _packed(
    df: DataFrame, n_partitions: int, build: Callable[[pa.Table], object]
) -> DataFrame:
    """Hash partition by id, to spread equal vectors, and pickle each partition's ``build`` result into one row."""

    def serialize_partition(rows: pa.Table) -> pa.Table:
        return pa.table(
            {"part": rows["part"][:1], "content": [pickle.dumps(build(rows))]}
        )

    partitioned = df.withColumn(
        "part", F.pmod(F.hash("vec_id"), F.lit(n_partitions))
    ).repartitionById(n_partitions, "part")
    return stage(
        partitioned.groupBy("part").applyInArrow(
            serialize_partition, "part int, content binary"
        )
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _search_home_shards(visits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for visit in _rows(visits):
        block = pickle.loads(visit["block"])
        if visit["tree"]:
            pickle.loads(visit["tree"]).improve(block)
        yield pa.record_batch(
            {
                "home": pa.array([visit["home"]], pa.int32()),
                "block": [pickle.dumps(block)],
            }
        )


def _search_remaining_shards(
    visits: Iterator[pa.RecordBatch], integral: bool
) -> Iterator[pa.RecordBatch]:
    for visit in _rows(visits):
        tree = pickle.loads(visit["tree"])
        block = pickle.loads(visit["block"])
        if visit["shard"] != visit["home"]:
            tree.improve(block)
        in_shard = np.isin(block.best_ids, tree.ids) & (
            block.best_scores > block.nothing
        )
        scores = block.best_scores[in_shard].astype(
            np.int64 if integral else np.float64
        )
        query_ids = block.ids[in_shard.nonzero()[0]]
        yield pa.record_batch(
            {"query_id": query_ids, "vec_id": block.best_ids[in_shard], "score": scores}
        )
