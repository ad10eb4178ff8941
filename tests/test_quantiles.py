from __future__ import annotations

import math

import numpy as np
import pytest

from rooftally.operators.quantiles import column_quantiles, group_quantiles

QUANTILES = {
    "low": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "p90": 0.9,
    "p99": 0.99,
    "high": 1.0,
}


def reference_quantile(values, probability):
    sorted_values = sorted(values)
    position = probability * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (upper - lower) * (position - math.floor(position))


def make_edge_case_groups():
    rng = np.random.default_rng(3)
    bucket_boundary = 1 + 2.0**-9
    return {
        None: rng.lognormal(12, 1, 500).round(2),
        "one value": np.array([7.5]),
        "all equal": np.full(50, 0.1),
        "mostly ties": rng.choice([1e5, 1e5, 1e5, 100_000.01, 2e5], 400),
        "both signs": np.concatenate([rng.normal(0, 5, 300), [0.0, -0.0] * 20]),
        "neighbouring doubles": 1 + rng.integers(0, 300, 400) * 2.0**-52,
        "across a cell boundary": bucket_boundary
        + rng.integers(-200, 200, 400) * 2.0**-52,
        "huge": rng.uniform(1e295, 1e308, 100),
        "subnormal": rng.integers(1, 5000, 100) * 5e-324,
        "all magnitudes": 10.0 ** rng.uniform(-300, 300, 300),
    }


@pytest.mark.parametrize("many_groups", [False, True])
def test_group_quantiles_match_sort_based_reference(frame, either_size, many_groups):
    groups = {name: values.tolist() for name, values in make_edge_case_groups().items()}
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan, -math.inf]
    ]
    df = frame([*rows, ("no values", None)], "name string, value double").repartition(5)

    actual = {
        row.name: tuple(row[1:])
        for row in group_quantiles(
            df, "value", ["name"], QUANTILES, many_groups
        ).collect()
    }

    assert actual == {
        name: (
            len(values),
            *(
                reference_quantile(values, probability)
                for probability in QUANTILES.values()
            ),
        )
        for name, values in groups.items()
    }


def test_column_quantiles_interpolate_and_handle_all_null_columns(frame):
    df = frame(
        [(number, None) for number in range(1, 11)],
        "`whole number` int, nothing double",
    )

    actual = column_quantiles(df, df.columns, {"p90": 0.9})

    assert actual["whole number"].asDict() == {
        "n_values": 10,
        "p90": pytest.approx(9.1),
    }
    assert actual["nothing"].asDict() == {"n_values": 0, "p90": None}


def test_rejects_out_of_range_probability(frame):
    with pytest.raises(ValueError, match="between 0 and 1"):
        column_quantiles(frame([(1.0,)], "value double"), ["value"], {"p": 90})
