from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rooftally.operators import dedup
from rooftally.operators.components import connected_components
from rooftally.operators.dedup import keep_first, keep_last
from rooftally.operators.missing import fill_with_medians
from rooftally.operators.numbering import (
    number_by_key,
    add_row_numbers,
    rank_descending,
)
from rooftally.operators.periods import build_validity_periods
from rooftally.operators.sampling import sample_fixed_size
from rooftally.operators.segments import label_luxury, luxury_thresholds
from rooftally.operators.skew import salted_lookup
from rooftally.operators.stacking import union_with_order_key
from tests.brute_force import find_connected_components
from tests.builders import rows_of


def test_number_by_key_assigns_consecutive_numbers_to_sparse_keys(frame, either_size):
    rng = random.Random(5)
    keys = {
        -(2**63),
        2**63 - 1,
        *range(16_370, 16_400),
        *(rng.randrange(-(2**50), 2**50) for _ in range(200)),
    }
    df = frame([(key,) for key in keys], "key bigint").repartition(4)

    assert rows_of(number_by_key(df, "key", "n", start=0)) == [
        (key, n) for n, key in enumerate(sorted(keys))
    ]


def test_row_numbers_restart_in_each_group(frame, either_size):
    rng = random.Random(6)
    rows = [
        (rng.choice([None, "a", "a", "a", "b"]), rng.randrange(3), f"v{index}")
        for index in range(300)
    ]
    numbered = add_row_numbers(
        frame(rows, "g string, n int, v string"), [F.desc("n"), "v"], "position", ["g"]
    )

    for row in numbered.collect():
        assert row.position == sum(
            g == row.g and (-n, v) <= (-row.n, row.v) for g, n, v in rows
        )
    assert numbered.count() == len(rows)


def test_rank_descending_gives_ties_equal_rank_with_gaps(frame, either_size):
    df = frame(
        [("a", 5.0), ("b", 5.0), ("a", 3.0), ("b", 9.0), ("b", 5.0), ("b", 1.0)],
        "g string, x double",
    )

    assert rows_of(rank_descending(df, "x", {"overall": [], "within": ["g"]})) == [
        ("a", 3.0, 5, 2),
        ("a", 5.0, 2, 1),
        ("b", 1.0, 6, 4),
        ("b", 5.0, 2, 2),
        ("b", 5.0, 2, 2),
        ("b", 9.0, 1, 1),
    ]


@pytest.mark.parametrize("far", [1_000, 2**63 - 1])
def test_union_preserves_input_order_and_fills_missing_columns_with_null(frame, far):
    dfs = [
        frame([(far, "b"), (-far, "a")], "key bigint, name string"),
        frame([], "key bigint, name string"),
        frame([(1.5, -far), (2.5, 3)], "extra double, key bigint"),
    ]
    unioned = union_with_order_key(dfs, "key", "order").orderBy("order").drop("order")

    assert [tuple(row) for row in unioned.collect()] == [
        (-far, "a", None),
        (far, "b", None),
        (-far, None, 1.5),
        (3, None, 2.5),
    ]


def test_dedup_keeps_entire_row_and_treats_null_keys_as_equal(frame):
    df = frame(
        [(3, None, 30.0), (1, None, None), (2, "k", 10.0), (4, "k", 20.0)],
        "n int, key string, price double",
    )

    assert rows_of(keep_first(df, ["key"], "n", rows=F.count("*"))) == [
        (1, None, None, 2),
        (2, "k", 10.0, 2),
    ]
    assert rows_of(keep_last(df, ["key"], "n")) == [(3, None, 30.0), (4, "k", 20.0)]


def test_split_separates_unique_keys_from_duplicate_keys(frame, either_size):
    unique_rows = [(n, f"once {n}") for n in range(200)]
    duplicate_rows = list(enumerate([None, None, *["hot"] * 50, *"abcabc"], 200))

    unique_df, candidates_df = dedup.split_by_key_uniqueness(
        frame(unique_rows + duplicate_rows, "n int, key string"), ["key"]
    )

    assert (rows_of(unique_df), rows_of(candidates_df)) == (unique_rows, duplicate_rows)


def test_hash_collisions_do_not_drop_rows_or_miss_duplicates(frame, monkeypatch):
    monkeypatch.setattr(dedup, "_MARK_LINES", 1)
    monkeypatch.setattr(dedup, "_WORDS_PER_LINE", 2)
    rows = list(enumerate([*range(300), *range(100)]))

    unique_rows, candidate_rows = map(
        rows_of, dedup.split_by_key_uniqueness(frame(rows, "n int, key int"), ["key"])
    )

    assert sorted(unique_rows + candidate_rows) == rows
    assert 0 < len(unique_rows) < 200 and all(key >= 100 for _, key in unique_rows)


def test_fill_with_medians_imputes_each_column_independently(frame):
    df = frame([(1.0, None), (None, None), (4.0, None)], "a double, b double")

    assert rows_of(fill_with_medians(df, ["a", "b"])) == [
        (1.0, 0.0),
        (2.5, 0.0),
        (4.0, 0.0),
    ]


def test_luxury_threshold_is_inclusive_and_requires_non_null_country(frame):
    prices = {
        "ten": range(1, 11),
        "eleven": range(1, 12),
        "equal": [5] * 4,
        None: range(1, 11),
    }
    listings = frame(
        [(country, float(price)) for country in prices for price in prices[country]],
        "country string, price_eur double",
    )

    labelled = label_luxury(listings, luxury_thresholds(listings)).collect()

    luxury_counts = Counter(
        row.country for row in labelled if row.luxury_label == "Luxury"
    )
    assert luxury_counts == {"ten": 1, "eleven": 2, "equal": 4}
    assert len(labelled) == listings.count()


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    def sample_ids(num_partitions, size=2_000, seed=42):
        return sorted(
            row.id
            for row in sample_fixed_size(
                spark.range(0, 40_000, 1, num_partitions), size, "id", seed
            ).collect()
        )

    sample = sample_ids(1)

    assert len(set(sample)) == len(sample) == 2_000
    assert sample == sample_ids(7) != sample_ids(7, seed=1)
    assert all(
        150 < count < 250 for count in Counter(key // 4_000 for key in sample).values()
    )
    assert [len(sample_ids(3, size)) for size in (0, 39_999, 50_000)] == [
        0,
        39_999,
        40_000,
    ]


def test_salted_lookup_matches_left_join(frame, nothing_is_small):
    df = frame(
        [(n, key) for n, key in enumerate([1] * 40 + [2] * 30 + [3, 3, 4, None])],
        "n bigint, key bigint",
    )
    lookup_df = frame(
        [(1, "hot", 40), (2, None, 30), (3, "cold", 2)],
        "key bigint, value string, uses bigint",
    )

    salted = salted_lookup(df, lookup_df, ["key"], lookup_df, "n")

    assert rows_of(salted) == rows_of(df.join(lookup_df, "key", "left"))


def test_connected_components_handles_chains_stars_and_self_loops(frame, either_size):
    rng = random.Random(8)
    chain = rng.sample(range(1_000, 9_000), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((-5, leaf) for leaf in range(100, 160)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(300, 400)) for _ in range(80)]

    labels = dict(connected_components(frame(edges, "a bigint, b bigint")).collect())

    expected = find_connected_components(edge for edge in edges if edge != (7, 7))
    assert labels.keys() == expected.keys()
    label_pairs = {(labels[node], expected[node]) for node in labels}
    assert len(label_pairs) == len(set(labels.values())) == len(set(expected.values()))


def test_validity_periods_match_run_length_encoding(frame, either_size):
    rng = random.Random(9)
    histories = {
        "restless": [float(rng.randrange(2)) for _ in range(60)],
        "steady": [1.0] * 40 + [2.0] + [1.0] * 25,
        "constant": [3.0] * 30,
        "short": [5.0, 6.0, 5.0],
        None: [4.0],
    }
    rows = [
        (key, price, date(2024, 1, 1 + n // 3), n)
        for key in histories
        for n, price in enumerate(histories[key])
    ]
    df = frame(
        rng.sample(rows, len(rows)), "key string, price double, day date, n bigint"
    )

    expected = set()
    for key in histories:
        runs = [
            (price, list(run))
            for price, run in groupby(
                (row for row in rows if row[0] == key), lambda row: row[1]
            )
        ]
        for index, (price, run) in enumerate(runs):
            valid_to = runs[index + 1][1][0][2] if index + 1 < len(runs) else None
            expected.add(
                (
                    key,
                    index + 1,
                    price,
                    run[0][2],
                    valid_to,
                    len(run),
                    runs[index - 1][0] if index else None,
                )
            )

    actual = rows_of(build_validity_periods(df, ["key"], "price", "day", "n"))
    assert set(actual) == expected and len(actual) == len(expected)
