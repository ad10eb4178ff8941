from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from rooftally.operators.correlation import correlation_matrix
from rooftally.operators.distributions import (
    automatic_histograms,
    box_statistics,
    density,
    histogram,
)
from tests.brute_force import kernel_density
from tests.builders import rows_of

GROUPED_SCHEMA = "g string, x double"


def flatten_groups(groups):
    return [(name, float(value)) for name, values in groups.items() for value in values]


def test_histogram_last_bin_is_right_inclusive_and_empty_bins_are_included(frame):
    df = frame(
        [*flatten_groups({"a": range(11), "b": [3]}), ("b", None), ("b", math.nan)],
        GROUPED_SCHEMA,
    )

    bins = rows_of(histogram(df, "x", ["g"], 5))

    assert [row[-1] for row in bins] == [2, 2, 2, 2, 3, 0, 1, 0, 0, 0]
    assert bins[4] == ("a", 5, 8.0, 10.0, 3)


def test_histogram_assigns_constant_values_to_first_bin(frame):
    df = frame(flatten_groups({"a": [4, 4]}), GROUPED_SCHEMA)

    assert rows_of(histogram(df, "x", ["g"], 2), "bin", "n_values") == [(1, 2), (2, 0)]
    assert rows_of(automatic_histograms(df, ["x"])) == [("x", 1, 1, 4.0, 4.0, 2)]


@pytest.mark.parametrize(
    "values",
    [np.random.default_rng(1).lognormal(0, 1, 700), np.array([5.0] * 30 + [6.5, 9])],
)
def test_automatic_bin_count_is_max_of_sturges_and_freedman_diaconis(frame, values):
    n_bins = max(
        len(np.histogram_bin_edges(values, rule)) - 1 for rule in ("sturges", "fd")
    )
    counts, _ = np.histogram(values, n_bins)

    actual = rows_of(
        automatic_histograms(
            frame(flatten_groups({"a": values}), GROUPED_SCHEMA), ["x"]
        ),
        "bin",
        "n_bins",
        "n_values",
    )

    assert actual == [
        (index + 1, n_bins, count) for index, count in enumerate(counts) if count
    ]


def test_whiskers_end_at_most_extreme_values_within_tukey_fences(frame):
    df = frame(
        flatten_groups(
            {
                None: [1, 2, 3, 4, 100],
                "flat": [5, 5, 5, 5, 6],
                "lone": [8],
                "on fence": [1, 2, 3, 4, 7],
            }
        ),
        GROUPED_SCHEMA,
    )

    assert rows_of(box_statistics(df, "x", ["g"])) == [
        (None, 5, 2, 3, 4, 1, 4, 1),
        ("flat", 5, 5, 5, 5, 5, 5, 1),
        ("lone", 1, 8, 8, 8, 8, 8, 0),
        ("on fence", 5, 2, 3, 4, 1, 7, 0),
    ]


def test_box_statistics_without_grouping_columns(frame, either_size):
    df = frame(flatten_groups({"a": [1, 2, 3, 4, 100]}), GROUPED_SCHEMA)

    assert rows_of(box_statistics(df, "x", [])) == [(5, 2, 3, 4, 1, 4, 1)]


def test_density_approximates_exact_kde(frame):
    rng = np.random.default_rng(2)
    groups = {
        "prices": rng.lognormal(12, 0.7, 3_000).round(-3),
        "two values": np.array([1.0, 2.0]),
        "spike between points": np.concatenate(
            [rng.uniform(500, 501, 20_000), [0, 1_000]]
        ),
    }
    curves = density(
        frame(flatten_groups({**groups, "constant": [3, 3]}), GROUPED_SCHEMA),
        "x",
        ["g"],
    ).toPandas()

    assert set(curves.g) == set(groups)
    for name, curve in curves.sort_values("point").groupby("g"):
        grid, bandwidth, exact_density = kernel_density(groups[name])
        np.testing.assert_allclose(curve.x, grid)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(
            curve.density, exact_density, rtol=0, atol=0.003 * exact_density.max()
        )


def test_density_without_grouping_columns(frame):
    values = np.array([1.0, 2.0, 7.0])
    df = frame(flatten_groups({"a": values}), GROUPED_SCHEMA)

    np.testing.assert_allclose(
        density(df, "x", []).orderBy("point").toPandas().density,
        kernel_density(values)[2],
    )
    assert density(df.limit(1), "x", []).isEmpty()


def test_correlation_matrix_uses_pairwise_complete_rows_and_is_numerically_stable(
    frame,
):
    rng = np.random.default_rng(4)
    base = rng.normal(size=400)
    pdf = pd.DataFrame(
        {
            "offset": 1e9 + base,
            "holes": np.where(
                rng.random(400) < 0.3, np.nan, rng.normal(size=400) - base
            ),
            "constant": 0.1,
            "absent": np.nan,
        }
    )
    pdf["constant_where_holes_is_known"] = np.where(pdf.holes.isna(), base, 0.3)
    df = frame(
        pdf.itertuples(index=False), ", ".join(f"{name} double" for name in pdf)
    ).repartition(3)

    matrix = correlation_matrix(df, df.columns).collect()

    assert len(matrix) == 25
    for col_a, col_b, n_pairs, correlation in matrix:
        complete_rows = pdf[pdf[col_a].notna() & pdf[col_b].notna()]
        has_variance = (
            complete_rows[col_a].nunique() > 1 and complete_rows[col_b].nunique() > 1
        )
        assert n_pairs == len(complete_rows)
        assert correlation == (
            pytest.approx(complete_rows[col_a].corr(complete_rows[col_b]), abs=1e-9)
            if has_variance
            else None
        )
