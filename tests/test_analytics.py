from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from rooftally.analytics import queries
from rooftally.analytics.dashboard import Selection, refresh_dashboard, selected_facts
from rooftally.schemas import SKEWED_MEASURES
from rooftally.warehouse.star import Star
from tests.brute_force import kernel_density
from tests.builders import rows_of
from tests.comparison import read_table


@pytest.fixture(scope="module")
def trimmed_facts(data_dir):
    facts = read_table(data_dir, "dw_facts").merge(
        read_table(data_dir, "dw_city"), how="left"
    )
    is_luxury = facts.price_eur >= facts.groupby("country").price_eur.transform(
        "quantile", 0.9
    )
    measures = facts[list(SKEWED_MEASURES)]
    within_limits = (measures <= measures.quantile(0.99)).all(axis=1)
    return facts.assign(luxury_label=np.where(is_luxury, "Luxury", "Standard"))[
        within_limits
    ]


def test_selection_applies_all_filters_and_inclusive_price_range(spark, awkward_dir):
    star = Star.from_data_dir(spark, awkward_dir)
    wide_pdf = star.wide_view(star.labelled()).toPandas()
    filtered_pdf = wide_pdf.query(
        "country == 'Spain' and city == 'Zed' and property_type in ('Villa', 'House') and luxury_label == 'Standard'"
    )
    low = sorted(filtered_pdf.price_eur)[3]
    high = sorted(filtered_pdf.price_eur)[-3]

    selected_df = selected_facts(
        star,
        Selection(["Spain"], ["Zed"], ["Villa", "House"], ["Standard"], (low, high)),
    )

    assert {row.fact_id for row in selected_df.collect()} == set(
        filtered_pdf[filtered_pdf.price_eur.between(low, high)].fact_id
    )


def test_empty_selection_returns_empty_panels(spark, awkward_dir, workspace):
    panels = refresh_dashboard(
        Star.from_data_dir(spark, awkward_dir), workspace, Selection(countries=[])
    )

    assert rows_of(panels.pop("headline")) == [(0, None, None, None, None)]
    assert set(rows_of(panels.pop("correlations"), "n_pairs", "correlation")) == {
        (0, None)
    }
    assert len(panels) == 7 and all(panel.isEmpty() for panel in panels.values())


def test_city_dashboard_filters_only_selection_panels(spark, awkward_dir, tmp_path):
    bars = queries.city_dashboard_refresh(
        spark, awkward_dir, str(tmp_path), ["Zed"], ["Villa"]
    ).toPandas()

    assert set(bars[bars.panel == "top_neighborhoods"].city) == {"Zed"}
    assert bars[bars.panel == "type_share"][["label", "value"]].values.tolist() == [
        ["Villa", 100.0]
    ]
    assert bars[bars.panel == "city_price"].city.nunique() == 6
    exported = pd.concat(
        pd.read_csv(part_file)
        for part_file in Path(tmp_path, "exports", "wide_view").glob("*.csv")
    )
    assert sorted(exported.fact_id) == sorted(
        read_table(awkward_dir, "dw_facts").fact_id
    )


def test_reports_use_documented_sort_order(spark, data_dir):
    prices = [
        row.avg_price for row in queries.luxury_by_country(spark, data_dir).collect()
    ]
    levels = [
        row.grouping_level
        for row in queries.rollup_country_segment(spark, data_dir).collect()
    ]

    assert prices == sorted(prices, reverse=True)
    assert levels == [3, 1, 0] + [1, 0, 0] * 3


def test_price_density_approximates_exact_kde(spark, data_dir, trimmed_facts):
    curves = queries.price_density(spark, data_dir).toPandas().sort_values("point")

    for country, prices in trimmed_facts.groupby("country").price_eur:
        grid, _, exact_density = kernel_density(prices.to_numpy())
        np.testing.assert_allclose(curves[curves.country == country].price_eur, grid)
        np.testing.assert_allclose(
            curves[curves.country == country].density,
            exact_density,
            rtol=0,
            atol=0.003 * exact_density.max(),
        )


def test_scatter_sample_is_representative_subset_of_trimmed_facts(
    spark, data_dir, trimmed_facts
):
    sample = queries.scatter_sample(spark, data_dir).toPandas()

    assert len(sample.merge(trimmed_facts)) == sample.fact_id.nunique() == 5_000
    proportions = [
        pdf.value_counts(["country", "luxury_label"], normalize=True)
        for pdf in (sample, trimmed_facts)
    ]
    assert (proportions[0] - proportions[1]).abs().max() < 0.02


@pytest.fixture(params=["data_dir", "awkward_dir"])
def listings_in(request):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, read_table(input_dir, "listings")


def assert_rank_within(values, estimate, probability, relative_error):
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - relative_error) * len(
        values
    ) - 1


def test_approx_luxury_threshold_has_bounded_rank_error_and_exact_counts(
    spark, listings_in
):
    input_dir, listings = listings_in
    prices_by_country = dict(
        list(
            listings[listings.price_eur.between(0, np.inf, "neither")]
            .groupby("country")
            .price_eur
        )
    )

    estimates = queries.approx_luxury_threshold(spark, input_dir).collect()

    assert len(estimates) == len(prices_by_country)
    for row in estimates:
        prices = prices_by_country[row.country]
        assert (row.n_values, row.luxury_properties) == (
            len(prices),
            (prices >= row.threshold).sum(),
        )
        assert_rank_within(prices, row.threshold, 0.9, 0.001)


def test_approx_city_quartiles_have_bounded_rank_error(spark, listings_in):
    input_dir, listings = listings_in
    valid_listings = listings[listings.price_per_m2.between(0, np.inf, "neither")]
    values_by_city = dict(
        list(
            valid_listings.groupby(
                [valid_listings.country.map(repr), valid_listings.city.map(repr)]
            ).price_per_m2
        )
    )

    estimates = queries.approx_city_quartiles(spark, input_dir).collect()

    assert len(estimates) == len(values_by_city)
    for row in estimates:
        values = values_by_city[repr(row.country), repr(row.city)].to_numpy()
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_rank_within(values, estimate, probability, 0.005)


def test_approx_cardinality_is_within_tolerance(spark, listings_in):
    input_dir, listings = listings_in
    years = listings.scraping_date.map(lambda day: day and str(day.year))
    listings_by_period = {"all": listings, **dict(list(listings.groupby(years)))}

    estimates = queries.approx_cardinality(spark, input_dir).collect()

    assert len(estimates) == 6 * len(listings_by_period)
    for row in estimates:
        values = listings_by_period[row.period][row.column_name]
        assert row.n_values == values.count()
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03)


def test_approx_cardinality_is_zero_for_empty_table(spark, empty_dir):
    columns = [
        "city",
        "country",
        "neighborhood",
        "property_id",
        "property_type",
        "source",
    ]

    assert rows_of(queries.approx_cardinality(spark, empty_dir)) == [
        (column, "all", 0, 0) for column in columns
    ]
