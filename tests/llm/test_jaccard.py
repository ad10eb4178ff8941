from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from rooftally.llm import jaccard
from rooftally.llm.jaccard import (
    JaccardJoin,
    choose_size_boundary,
    drop_near_duplicates,
    near_duplicate_components,
)
from rooftally.operators import skew
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    replace_random_words,
    sort_rows,
    split_lowercase_words,
    generate_text,
    make_invalid_id_rows,
)


def make_near_threshold_rows():
    """Return overlapping spans of one text, so pairs of all sizes fall near the Jaccard threshold and form chains."""
    rng = random.Random(0)
    words = generate_text(99, 150).split()
    spans = [
        (rng.randrange(12), rng.choice([7, 8, 9, 11, 12, 16, 20, 30, 36, 70, 90]))
        for _ in range(150)
    ]
    return [
        (1000 + n, " ".join(words[start : start + size]))
        for n, (start, size) in enumerate(spans)
    ]


def shingles(text):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(rows):
    sets = {
        doc_id: shingles(text) for doc_id, text in sorted(rows, key=lambda row: row[0])
    }
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    edges = [pair for pair in candidates if 100 * pair[2] >= 75 * pair[3]]
    components = {doc_id: doc_id for doc_id in sets}
    while unmerged_edges := [
        (a, b) for a, b, *_ in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return sets, edges, components


ROWS = make_edge_case_rows() + make_near_threshold_rows()
SETS, LINKS, COMPONENTS = brute_force_clusters(ROWS)


@pytest.fixture(scope="module")
def join(spark):
    return JaccardJoin(make_documents_df(spark, ROWS))


@pytest.mark.parametrize("boundary", [0, 7, 28, 500])
def test_links_match_brute_force_for_any_size_boundary(join, monkeypatch, boundary):
    monkeypatch.setattr(join, "boundary", boundary)
    monkeypatch.setattr(jaccard, "LIST_BLOCK", 5)
    representatives = set(
        {shingle_set: doc_id for doc_id, shingle_set in reversed(SETS.items())}.values()
    )

    assert sorted(join.links().collect()) == [
        edge for edge in LINKS if representatives.issuperset(edge[:2])
    ]


def test_components_match_brute_force_with_mixed_set_sizes_and_salted_joins(
    join, monkeypatch
):
    monkeypatch.setattr(join, "boundary", 12)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)

    assert sorted(join.components().collect()) == [
        (doc_id, len(SETS[doc_id]), COMPONENTS[doc_id]) for doc_id in SETS
    ]


def test_link_counts_include_exact_duplicates(join):
    degrees = Counter(node for edge in LINKS for node in edge[:2])

    assert sorted(join.link_counts().collect()) == [
        (doc_id, degrees[doc_id]) for doc_id in SETS
    ]


def test_size_boundary_is_chosen_by_estimated_cost(frame):
    def get_boundary(*set_stats):
        stats_df = frame(
            [(*row, 1) for row in set_stats],
            "size long, frequencies array<long>, uses long",
        )
        return choose_size_boundary(stats_df, n_documents=10**9)

    near_duplicate = (400, [2] * 102)
    boilerplate = (12, [10, 100, 1000, 10**4, 10**5])

    assert get_boundary(near_duplicate) == 0
    assert get_boundary(near_duplicate, boilerplate) == 12


def test_large_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    near_duplicates = [
        (n, replace_random_words(generate_text(1, 300), n, 2)) for n in range(600)
    ]
    comparison_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(self, pairs):
        comparison_counts.append(pairs.count())
        return original_verify(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    docs_df = make_documents_df(
        spark, [*near_duplicates, *make_invalid_id_rows(), (700, None), (701, "")]
    )

    deduped_df = drop_near_duplicates(docs_df)

    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        zip([0, 700, 701, 900, 901, None, None])
    )
    assert sum(comparison_counts) < 10 * len(near_duplicates)
    assert deduped_df.columns == docs_df.columns
    assert_extra_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert near_duplicate_components(make_documents_df(spark, [])).collect() == []
