from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rooftally.models import queries
from rooftally.models.hedonic import fit_hedonic_prices
from rooftally.models.tiers import assign_tiers
from rooftally.models.valuation import (
    ConvergenceError,
    ModelSettings,
    estimate_luxury_probability,
    estimate_prices,
)
from rooftally.warehouse.layout import CITY, TIME
from rooftally.warehouse.star import Star
from tests.awkward_tables import write_tables
from tests.builders import make_fact, rows_of
from tests.comparison import read_table


def read_facts_with_cities(table_dir):
    return read_table(table_dir, "dw_facts").merge(read_table(table_dir, "dw_city"))


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_hedonic_fit_matches_ordinary_least_squares(spark, request, tables):
    table_dir = request.getfixturevalue(tables)
    valid_facts = (
        read_facts_with_cities(table_dir)
        .dropna()
        .query("price_eur > 0 and area_m2 > 0")
    )

    fits = queries.hedonic_price_fit(spark, table_dir).collect()

    assert len(fits) == 3
    for country, *actual in fits:
        facts = valid_facts[valid_facts.country == country]
        design_matrix = np.column_stack(
            [
                np.ones(len(facts)),
                np.log(facts.area_m2),
                facts.bedrooms,
                facts.bathrooms,
            ]
        )
        log_prices = np.log(facts.price_eur.to_numpy())
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, log_prices)
        assert actual == pytest.approx(
            [len(facts), *coefficients, 1 - rss / log_prices.var() / len(facts)],
            rel=1e-8,
        )


def test_hedonic_coefficients_are_null_when_rank_deficient(frame):
    features = [
        (50.0, 1.0, 1.0),
        (80.0, 2.0, 3.0),
        (90.0, 4.0, 1.0),
        (120.0, 3.0, 2.0),
        (70.0, 5.0, 2.0),
    ]
    rows = [
        ("collinear", area * 9, area, bedrooms, 0.1 * bedrooms + 0.7)
        for area, bedrooms, _ in features
    ]
    rows += [
        ("constant", area * 9, area, 0.1, bathrooms) for area, _, bathrooms in features
    ]
    rows += [("few", values[0] * 9, *values) for values in features[:3]]
    rows += [("same price", 1.0, *values) for values in features]
    df = frame(
        rows,
        "country string, price_eur double, area_m2 double, bedrooms double, bathrooms double",
    )

    assert rows_of(fit_hedonic_prices(df)) == [
        ("collinear", 5, *[None] * 5),
        ("constant", 5, *[None] * 5),
        ("few", 3, *[None] * 5),
        ("same price", 5, 0, 0, 0, 0, None),
    ]


def test_price_index_matches_dummy_variable_regression(spark, awkward_dir):
    facts = (
        read_facts_with_cities(awkward_dir)
        .merge(read_table(awkward_dir, "dw_time"))
        .query("price_per_m2 > 0")
    )

    actual = (
        queries.mix_adjusted_price_index(spark, awkward_dir)
        .toPandas()
        .sort_values("year")
    )

    for country, group in facts.groupby("country"):
        year_dummies = pd.get_dummies(
            group.scraping_date.map(lambda day: day.year), dtype=float
        )
        cell_dummies = pd.get_dummies(
            group.groupby(["neighborhood_id", "property_type_id"]).ngroup(), dtype=float
        )
        effects, *_ = np.linalg.lstsq(
            np.hstack([year_dummies.iloc[:, 1:], cell_dummies]),
            np.log(group.price_per_m2),
        )
        country_index = actual[actual.country == country]
        assert country_index.total_properties.tolist() == year_dummies.sum().tolist()
        np.testing.assert_allclose(
            country_index.index_value,
            100 * np.exp([0, *effects[: year_dummies.shape[1] - 1]]),
        )


def test_price_index_links_years_via_shared_cells_and_is_null_when_disconnected(
    spark, tmp_path
):
    sales = [
        (1, 2020, 10.0),
        (1, 2022, 20.0),
        (2, 2022, 500.0),
        (2, 2021, 250.0),
        (3, 2023, 7.0),
        (3, 2024, 9.0),
    ]
    tables = {
        "dw_facts": [
            make_fact(n, neighborhood_id=cell, time_id=year, price_per_m2=price)
            for n, (cell, year, price) in enumerate(sales)
        ],
        "dw_city": [(1, "Zed", "Spain")],
        "dw_time": [(year, date(year, 6, 1)) for year in range(2018, 2026)],
    }

    index = rows_of(
        queries.mix_adjusted_price_index(spark, write_tables(tmp_path, tables)),
        "year",
        "index_value",
    )

    assert index == [
        (2020, 100),
        (2021, pytest.approx(100)),
        (2022, pytest.approx(200)),
        (2023, None),
        (2024, None),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_price_model_beats_mean_baseline_on_holdout(spark, data_root, scale):
    estimates = queries.price_estimate_model(spark, str(data_root / scale)).toPandas()
    log_prices = np.log(estimates.price_eur)
    is_holdout = estimates.is_holdout

    rmse = np.sqrt(
        ((np.log(estimates.estimated_price) - log_prices)[is_holdout] ** 2).mean()
    )
    assert rmse <= 0.8 * np.sqrt(
        ((log_prices[~is_holdout].mean() - log_prices[is_holdout]) ** 2).mean()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_luxury_classifier_meets_minimum_auc_on_holdout(spark, data_root, scale):
    holdout = (
        queries.luxury_classifier(spark, str(data_root / scale))
        .where("is_holdout")
        .toPandas()
    )
    n_luxury = holdout.is_luxury.sum()
    n_standard = (~holdout.is_luxury).sum()

    auc = (
        holdout.luxury_probability.rank()[holdout.is_luxury].mean() - (n_luxury + 1) / 2
    ) / n_standard
    assert auc >= 0.8


def test_estimates_are_independent_of_holdout_prices_and_partitioning(
    spark, awkward_dir
):
    facts = Star.from_data_dir(spark, awkward_dir).wide(CITY, TIME)
    is_holdout = F.col("time_id") < 10
    perturbed = facts.withColumns(
        {
            "price_eur": F.col("price_eur") * F.when(is_holdout, 7).otherwise(1),
            "price_per_m2": F.lit(1.0),
        }
    )

    baseline_rows, perturbed_rows = (
        rows_of(estimate_prices(df, is_holdout), "fact_id", "estimated_price")
        for df in (facts, perturbed.repartition(5))
    )

    assert baseline_rows == perturbed_rows
    assert len(baseline_rows) == facts.where("price_eur > 0").count()
    assert all(0 < price < np.inf for _, price in baseline_rows)


@pytest.mark.parametrize(
    ("luxury", "held"),
    [("area_m2 > 200", "time_id < 10"), ("false", "false"), ("true", "true")],
)
def test_probabilities_are_valid_for_separable_single_class_and_empty_training_sets(
    spark, awkward_dir, luxury, held
):
    facts = Star.from_data_dir(spark, awkward_dir).wide(CITY, TIME)

    predictions = estimate_luxury_probability(facts, F.expr(luxury), F.expr(held))

    assert (
        predictions.where("luxury_probability BETWEEN 0 AND 1").count() == facts.count()
    )


def make_synthetic_listings(spark, **overrides):
    defaults = {
        "country": "'Spain'",
        "year": "2020",
        "area_m2": "double(50 + id % 7 * 10)",
        "bedrooms": "3D",
    }
    foreign_keys = dict.fromkeys(
        ["city_id", "neighborhood_id", "property_type_id", "source_id"], "1L"
    )
    column_exprs = {
        "fact_id": "id",
        "bathrooms": "2D",
        **foreign_keys,
        **defaults,
        **overrides,
    }
    return spark.range(8_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def test_rarest_of_200_countries_gets_its_own_price_level(spark):
    listings = make_synthetic_listings(
        spark,
        country="if(id < 30, 'rare', string(id % 199))",
        price_eur="area_m2 * if(id < 30, 10000, 1000)",
    )

    estimates = estimate_prices(listings, F.lit(False)).toPandas()

    assert (estimates.estimated_price / estimates.price_eur).between(0.7, 1.1).all()


def test_outlier_and_null_room_counts_are_distinguished_from_typical_values(spark):
    listings = make_synthetic_listings(
        spark,
        bedrooms="array(3D, 11D, NULL)[int(id % 3)]",
        price_eur="1e5 * (1 + id % 3)",
    )

    estimates = estimate_prices(listings, F.lit(False)).toPandas()

    np.testing.assert_allclose(
        estimates.estimated_price, estimates.price_eur, rtol=0.01
    )


def test_raises_when_fit_does_not_converge(spark):
    with pytest.raises(ConvergenceError):
        estimate_luxury_probability(
            make_synthetic_listings(spark),
            F.expr("area_m2 > 90"),
            F.lit(False),
            ModelSettings(max_iterations=2),
        )


def assert_tiers_converged(cities, k):
    points = cities[["log_price_m2", "log_area"]]
    centroids = points.groupby(cities.cluster).mean()
    assert (
        centroids.index.tolist() == list(range(1, k + 1))
        and centroids.log_price_m2.is_monotonic_increasing
    )

    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(cities)), cities.cluster - 1]
    assert (assigned_distances - distances.min(axis=1)).max() < 1e-6

    price_bands = np.array_split(points.sort_values("log_price_m2").to_numpy(), k)
    assert (assigned_distances**2).sum() <= sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in price_bands
    ) + 1e-12


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_market_tiers_converge_with_inertia_no_worse_than_price_bands(
    spark, data_root, scale
):
    cities = queries.city_market_clusters(spark, str(data_root / scale)).toPandas()

    facts = read_facts_with_cities(data_root / scale).query(
        "price_per_m2 > 0 and area_m2 > 0"
    )
    expected = (
        np.log(facts.area_m2)
        .groupby([facts.country, facts.city])
        .agg(["mean", "size"])
        .query("size >= 30")
    )
    np.testing.assert_allclose(
        cities.set_index(["country", "city"]).sort_index().log_area, expected["mean"]
    )
    assert_tiers_converged(cities, 4)


@pytest.mark.parametrize(
    ("prices", "tiers"),
    [
        ([7.0] * 5, 1),
        ([7.0] * 9 + [8.0], 2),
        ([7.0] * 12 + [7.001, 7.002, 9.0], 4),
        ([1.0, 1.1, 1.2, 5.0, 5.1, 5.2, 9.0, 9.1], 4),
    ],
)
def test_no_tier_is_empty_when_cities_have_identical_features(frame, prices, tiers):
    rows = [("Spain", f"city {n}", price, 4.5) for n, price in enumerate(prices)]
    cities = frame(
        rows, "country string, city string, log_price_m2 double, log_area double"
    )

    assert_tiers_converged(assign_tiers(cities).toPandas(), tiers)
