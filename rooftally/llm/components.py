"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Before each iteration, every task contracts its local edges, which reduces most graphs to a star forest immediately.
The steps use aggregations and salted lookups, so they tolerate skew from nodes of arbitrarily high degree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.tasks import prepare_workers, stage
from rooftally.operators.skew import salted_lookup
from rooftally.plans.staging import temporary_stages

# Approximate number of edges a task buffers before contracting them.
CONTRACTION_BATCH_SIZE = 1 << 20


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` connected by the edges (``a``, ``b``) with its ``component``, the smallest reachable id."""
    prepare_workers(edges.sparkSession)
    with temporary_stages() as retain:
        while True:
            ordered_edges = edges.filter("a != b").selectExpr(
                "bigint(least(a, b)) AS low", "bigint(greatest(a, b)) AS high"
            )
            contracted_edges = stage(
                ordered_edges.distinct().mapInArrow(_contract, "low long, high long")
            )
            nodes = stage(
                contracted_edges.selectExpr("explode(array(low, high)) AS node", "low")
                .groupBy("node")
                .agg(
                    F.min("low").alias("component"),
                    F.max("low").alias("other"),
                    F.count("*").alias("uses"),
                )
            )
            if nodes.filter("component != other").isEmpty():
                return retain(nodes).select("node", "component")
            edges = _small_stars(_large_stars(contracted_edges, nodes))


def _large_stars(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    centres = nodes.withColumnRenamed("node", "low")
    joined = salted_lookup(
        edges, centres.select("low", "component"), ["low"], centres, "high"
    )
    return stage(joined.selectExpr("component AS low", "high"))


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    centres = stage(
        edges.groupBy("high").agg(F.min("low").alias("a"), F.count("*").alias("uses"))
    )
    joined = salted_lookup(edges, centres.drop("uses"), ["high"], centres, "low")
    return joined.selectExpr("a", "if(low = a, high, low) AS b")


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CONTRACTION_BATCH_SIZE:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["low"], edges["high"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"low": nodes[roots][is_leaf], "high": nodes[is_leaf]})
