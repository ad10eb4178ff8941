"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration replaces every node with the lowest-hash node among itself and its neighbours. This removes a
constant fraction of the nodes for any graph topology, so even a long chain needs only O(log n) iterations, and
the edge list never grows. An iteration is one aggregation and two lookup joins, with high-degree nodes salted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.skew import skew_aware_lookup
from rooftally.plans.staging import localize_if_small, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected edge list ``(a, b)`` with integer node IDs.

    Returns ``node`` and ``component`` for every node that is linked to another one. The label is one of
    the component's node IDs, though not necessarily the lowest.
    """
    edges = materialize(_normalize_edges(edges))
    mappings: list[DataFrame] = []
    while (local_edges := localize_if_small(edges)) is None:
        mapping = materialize(_merge_into_neighbours(edges, seed=len(mappings)))
        remapped = edges
        for end, other_end in ("ab", "ba"):
            remapped = skew_aware_lookup(
                remapped,
                mapping.toDF(end, f"merged_{end}"),
                [end],
                other_end,
                same_keys=edges,
            )
        edges = materialize(
            _normalize_edges(remapped.selectExpr("merged_a AS a", "merged_b AS b"))
        )
        mappings.append(mapping)

    labels = _label_small_graph(local_edges)
    for mapping in reversed(mappings):
        resolved = skew_aware_lookup(
            mapping.toDF("_member", "node"), labels, ["node"], "_member"
        )
        labels = materialize(
            resolved.select("_member", F.coalesce("component", "node")).toDF(
                "node", "component"
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        "CAST(least(a, b) AS BIGINT) AS a",
        "CAST(greatest(a, b) AS BIGINT) AS b",
    )
    return edges.filter("a != b").selectExpr(*endpoints).distinct()


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS merged")
    )


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Label a graph known to be small with union-find on the driver, avoiding further Spark job overhead."""
    table = edges.toArrow()
    nodes, node_indices = np.unique(
        np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]),
        return_inverse=True,
    )
    a, b = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return edges.sparkSession.createDataFrame(
        pa.table({"node": nodes, "component": nodes[root]})
    )
