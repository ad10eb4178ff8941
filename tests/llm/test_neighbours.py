from __future__ import annotations

import math
from itertools import zip_longest

import numpy as np
import pytest

from rooftally.llm import neighbours
from rooftally.llm.kd_tree import METRICS, KdTree, QueryBlock
from rooftally.llm.neighbours import top_k
from tests.llm.corpora import sort_rows

METRIC_TERMS = {
    "inner_product": lambda x, y: x * y,
    "euclidean": lambda x, y: -((x - y) ** 2),
}


def brute_force_knn(vectors: dict, queries: dict, k: int, metric: str) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(
                METRIC_TERMS[metric](*pair)
                for pair in zip_longest(query, vector, fillvalue=0)
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        nearest = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
        rows += [(query_id, rank, *entry) for rank, entry in enumerate(nearest, 1)]
    return rows


@pytest.mark.parametrize("metric", METRICS)
def test_kd_tree_is_exact_and_prunes_with_duplicate_vectors(metric):
    rng = np.random.default_rng(0)
    ids = rng.permutation(3000)
    points = rng.integers(-50, 50, (3000, 3))
    points[:1000] = 49
    query_block = QueryBlock(ids[::100], points[::100], 5, metric)
    vectors = dict(zip(ids.tolist(), points.tolist(), strict=True))

    n_scored = KdTree(ids, points, leaf_size=8).improve(query_block)

    expected = brute_force_knn(
        vectors, {vec_id: vectors[vec_id] for vec_id in ids[::100].tolist()}, 5, metric
    )
    assert list(
        zip(query_block.best_ids.flat, query_block.best_scores.flat, strict=True)
    ) == [row[2:] for row in expected]
    assert n_scored < 0.1 * 30 * 3000


def test_propagated_score_bound_prunes_distant_tree():
    points = np.random.default_rng(1).normal(size=(500, 4))
    query_block = QueryBlock(np.array([-1]), points[:1], 3, "euclidean")
    KdTree(np.arange(500), points).improve(query_block)

    assert KdTree(np.arange(500, 1000), points + 100).improve(query_block) == 0


@pytest.mark.parametrize(
    ("metric", "scale"), [("inner_product", 100_000_007), ("euclidean", 1)]
)
def test_top_k_matches_brute_force_across_shards_and_blocks(
    frame, monkeypatch, metric, scale
):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 30)
    vectors = dict(
        enumerate(
            (np.random.default_rng(2).integers(-3, 4, (400, 4)) * scale).tolist(), -100
        )
    )
    df = frame(vectors.items(), "vec_id long, embedding array<long>")

    actual = top_k(df, df.filter("vec_id % 10 = 0"), 5, metric).collect()

    assert sorted(actual) == brute_force_knn(
        vectors, {n: vector for n, vector in vectors.items() if n % 10 == 0}, 5, metric
    )


def test_top_k_skips_invalid_rows_and_handles_empty_input(frame):
    valid_vectors = {1: [1.0, 2.0], 2: [0.5], 3: [], 4: [1.0, 2.0]}
    invalid_rows = [
        (4, [1.0, 2.0]),
        (2, [9.0]),
        (None, [5.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    rows = [(*row, 1, 1) for row in [*valid_vectors.items(), *invalid_rows]]
    df = frame(rows, "vec_id int, embedding array<float>, part int, rank int")

    assert sort_rows(top_k(df, df, 5).collect()) == brute_force_knn(
        valid_vectors, valid_vectors, 5, "inner_product"
    )
    assert (
        top_k(df.limit(0), df, 5).collect() == top_k(df, df.limit(0), 5).collect() == []
    )


def test_top_k_raises_when_scores_could_overflow(frame):
    df = frame([(1, [2**40]), (2, [2**40])], "vec_id long, embedding array<long>")

    with pytest.raises(ValueError, match="overflow"):
        top_k(df, df, 1)
