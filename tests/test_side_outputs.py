"""Read back every table written by the report jobs and compare it with a pandas reference."""

from __future__ import annotations

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from rooftally.analytics import queries as analytics
from rooftally.analytics.dashboard import Selection
from rooftally.audit import queries as audit
from rooftally.quality import duckdb_sql as quality_sql
from rooftally.quality import queries as quality
from rooftally.schemas import SKEWED_MEASURES, MEASURES
from tests.awkward_tables import write_tables
from tests.brute_force import kernel_density
from tests.comparison import assert_matches_sql, read_table

CORRELATION_COLUMNS = [*MEASURES, "luxury_threshold_country"]


@pytest.fixture(scope="module")
def facts(data_dir):
    wide = read_table(data_dir, "dw_facts")
    for dimension in ("dw_city", "dw_neighborhood", "dw_property_type"):
        wide = wide.merge(read_table(data_dir, dimension), how="left")
    threshold = wide.groupby("country").price_eur.transform("quantile", 0.9)
    labels = np.where(wide.price_eur >= threshold, "Luxury", "Standard")
    return wide.assign(luxury_threshold_country=threshold, luxury_label=labels)


def read_output_tables(output_dir: Path) -> dict[str, pd.DataFrame]:
    return {
        table_dir.name: pd.read_parquet(table_dir) for table_dir in output_dir.iterdir()
    }


def assert_table_matches(
    table: pd.DataFrame, expected: pd.DataFrame | pd.Series, tolerance: float = 1e-9
) -> None:
    """Assert that ``table`` matches the rows and columns of ``expected``, using its index as the key."""
    expected = pd.DataFrame(expected).sort_index()
    actual = table.set_index(expected.index.names).sort_index()[expected.columns]
    assert actual.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(
        actual.astype(float), expected.astype(float), rtol=tolerance, atol=1e-14
    )


def expected_mean_prices(df, *keys):
    return df.groupby(list(keys)).price_eur.mean().rename("avg_price")


def expected_counts(df, *keys):
    return df.groupby(list(keys)).size().rename("total_properties")


def expected_box_stats(df, value_col, *keys):
    def compute_box_stats(values):
        q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
        inliers = values[values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        whiskers = {
            "whisker_low": inliers.min(),
            "whisker_high": inliers.max(),
            "outliers": len(values) - len(inliers),
        }
        return pd.Series(
            {"n_values": len(values), "q1": q1, "median": median, "q3": q3, **whiskers}
        )

    return df.groupby(list(keys))[value_col].apply(compute_box_stats).unstack()


def assign_price_bins(prices, n_bins):
    return np.minimum(
        1 + (prices - prices.min()) * n_bins // (prices.max() - prices.min()), n_bins
    ).rename("bin")


def price_histogram(df):
    df = df.dropna(subset="country")
    bin_counts = pd.crosstab(df.country, assign_price_bins(df.price_eur, 60))
    return (
        bin_counts.reindex(columns=range(1, 61), fill_value=0)
        .stack()
        .rename("n_values")
    )


def expected_correlations(df, columns):
    return (
        df[list(columns)]
        .corr()
        .stack()
        .rename_axis(["column_a", "column_b"])
        .rename("correlation")
    )


def curve(values, name):
    grid, bandwidth, density = kernel_density(values.to_numpy())
    return pd.DataFrame(
        {name: grid, "bandwidth": bandwidth, "density": density},
        pd.RangeIndex(1, 201, name="point"),
    )


def test_figure_tables_match_pandas(spark, data_dir, facts, tmp_path):
    measures = facts[list(SKEWED_MEASURES)]
    trimmed = facts[(measures <= measures.quantile(0.99)).all(axis=1)]
    bedrooms_trimmed = trimmed[trimmed.bedrooms <= trimmed.bedrooms.quantile(0.99)]

    analytics.figure_tables_job(spark, data_dir, str(tmp_path))

    tables = read_output_tables(tmp_path / "figures")
    assert_table_matches(
        tables.pop("country_price"), expected_mean_prices(trimmed, "country")
    )
    assert_table_matches(
        tables.pop("top_cities"),
        expected_mean_prices(trimmed, "country", "city").nlargest(20),
    )
    assert_table_matches(
        tables.pop("top_types"), expected_counts(trimmed, "property_type")
    )
    assert_table_matches(
        tables.pop("segments"), expected_counts(facts, "country", "luxury_label")
    )
    assert_table_matches(tables.pop("price_histogram"), price_histogram(trimmed))
    assert_table_matches(
        tables.pop("price_density"),
        trimmed.groupby("country").price_eur.apply(curve, "price_eur"),
        0.01,
    )
    assert_table_matches(
        tables.pop("box_unit_price_by_segment"),
        expected_box_stats(trimmed, "price_per_m2", "country", "luxury_label"),
    )
    assert_table_matches(
        tables.pop("box_price_by_bedrooms"),
        expected_box_stats(bedrooms_trimmed, "price_eur", "bedrooms", "country"),
    )
    assert_table_matches(
        tables.pop("correlation_matrix"),
        expected_correlations(trimmed, CORRELATION_COLUMNS),
    )
    assert tables.pop("scatter_sample").merge(trimmed).fact_id.nunique() == 5_000
    mask = tables.pop("null_mask")
    sampled = (
        read_table(data_dir, "dw_facts").set_index("fact_id").loc[mask.fact_id.unique()]
    )
    assert_table_matches(mask, sampled.isna().add_suffix("_null"))
    assert len(mask) == 5_000 and not tables


def test_exploration_tables_match_pandas(spark, data_dir, facts, tmp_path):
    n_bins = max(
        len(np.histogram_bin_edges(facts.price_eur, rule)) - 1
        for rule in ("fd", "sturges")
    )

    def expected_section(name):
        counts = expected_counts(facts, name)
        return pd.concat(
            [
                counts,
                expected_mean_prices(facts, name),
                (100 * counts / counts.sum()).rename("share_pct"),
            ],
            axis=1,
        )

    analytics.exploration_report_job(spark, data_dir, str(tmp_path))

    tables = read_output_tables(tmp_path / "exploration")
    sections = {
        name: expected_section(name)
        for name in ("city", "neighborhood", "property_type")
    }
    assert_table_matches(
        tables.pop("sections"), pd.concat(sections, names=["section", "name"])
    )
    assert_table_matches(
        tables.pop("price_histogram"),
        assign_price_bins(facts.price_eur, n_bins).value_counts().rename("n_values"),
    )
    assert_table_matches(
        tables.pop("price_density"), curve(facts.price_eur, "price_eur"), 0.01
    )
    assert_table_matches(
        tables.pop("box_unit_price_by_city"),
        expected_box_stats(facts, "price_per_m2", "city"),
    )
    assert_table_matches(
        tables.pop("box_price_by_bedrooms"),
        expected_box_stats(facts, "price_eur", "bedrooms"),
    )
    assert_table_matches(
        tables.pop("correlations"), expected_correlations(facts, MEASURES)
    )
    assert not tables


def test_dashboard_panels_match_pandas(spark, data_dir, facts, tmp_path):
    selection = Selection(["Spain", "Netherlands"], price_range=(1e4, 9e6))
    filtered = facts[
        facts.property_type.notna() & facts.country.isin(selection.countries)
    ]
    filtered = filtered[filtered.price_eur.between(*selection.price_range)]
    plotted = filtered[filtered.price_eur <= filtered.price_eur.quantile(0.99)]
    means = filtered[["price_eur", "price_per_m2"]].mean()
    luxury_pct = 100 * (filtered.luxury_label == "Luxury").mean()

    analytics.dashboard_refresh(spark, data_dir, str(tmp_path), selection)

    tables = read_output_tables(tmp_path / "dashboard")
    expected_kpis = [
        len(filtered),
        *means,
        luxury_pct,
        expected_mean_prices(filtered, "country").idxmax(),
    ]
    assert tables.pop("headline").iloc[0].tolist() == pytest.approx(expected_kpis)
    assert_table_matches(
        tables.pop("points"), plotted.set_index("fact_id")[CORRELATION_COLUMNS]
    )
    assert_table_matches(
        tables.pop("unit_price_boxes"),
        expected_box_stats(plotted, "price_per_m2", "country", "luxury_label"),
    )
    assert_table_matches(tables.pop("price_histogram"), price_histogram(plotted))
    assert_table_matches(
        tables.pop("correlations"), expected_correlations(plotted, CORRELATION_COLUMNS)
    )
    assert_table_matches(
        tables.pop("country_price"), expected_mean_prices(plotted, "country")
    )
    assert_table_matches(
        tables.pop("top_cities"),
        expected_mean_prices(plotted, "country", "city").nlargest(15),
    )
    assert_table_matches(
        tables.pop("type_counts"), expected_counts(filtered, "property_type")
    )
    assert_table_matches(
        tables.pop("segments"), expected_counts(filtered, "country", "luxury_label")
    )
    assert not tables


@pytest.mark.parametrize("types", [["Villa", "House"], []], ids=["some", "none"])
def test_city_dashboard_panels_match_pandas(spark, data_dir, facts, tmp_path, types):
    filtered = facts[facts.city.notna() & facts.property_type.isin(types)]

    analytics.city_dashboard_refresh(
        spark, data_dir, str(tmp_path), property_types=types
    )

    tables = read_output_tables(tmp_path / "city_dashboard")
    unit_prices = filtered.groupby(["city", "neighborhood"]).price_per_m2.mean()
    expected_kpis = [
        len(facts),
        *facts[["price_eur", "price_per_m2", "area_m2"]].mean(),
    ]
    assert tables.pop("kpi").value.tolist() == pytest.approx(expected_kpis)
    assert tables.pop("selected_count").selected_count.tolist() == [len(filtered)]
    assert_table_matches(
        tables.pop("points"),
        filtered.set_index("fact_id")[["area_m2", "price_eur", "bedrooms"]],
    )
    assert_table_matches(
        tables.pop("unit_price_boxes"),
        expected_box_stats(facts, "price_per_m2", "city"),
    )
    assert_table_matches(tables.pop("city_price"), expected_mean_prices(facts, "city"))
    assert_table_matches(
        tables.pop("top_neighborhoods"), unit_prices.nlargest(10).rename("avg_price_m2")
    )
    assert_table_matches(
        tables.pop("type_share"),
        (100 * expected_counts(filtered, "property_type") / len(filtered)).rename(
            "share_pct"
        ),
    )
    assert not tables


def test_profile_tables_match_reference(spark, awkward_dir, tmp_path):
    reference_sql = {
        "columns": quality_sql.COLUMN_PROFILE,
        "describe": quality_sql.NUMERIC_SUMMARIES,
        "duplicates": quality_sql.DUPLICATE_COUNTS,
        "histograms": quality_sql.AUTOMATIC_HISTOGRAMS,
        "null_mask": quality_sql.NULL_MASK,
        "outliers": quality_sql.OUTLIER_FENCES,
        "value_counts": quality_sql.VALUE_COUNTS,
    }

    quality.profile_report_job(spark, awkward_dir, str(tmp_path))

    tables = read_output_tables(tmp_path / "profile")
    assert set(tables) == {*reference_sql, "densities"}
    for name, sql in reference_sql.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "profile" / name)), sql, awkward_dir
        )
    assert_table_matches(
        tables["densities"], expected_profile_curves(awkward_dir), 0.01
    )


def expected_profile_curves(data_dir):
    def compute_scaled_density(values):
        iqr = values.quantile(0.75) - values.quantile(0.25)
        value_range = values.max() - values.min()
        fd_bins = value_range * len(values) ** (1 / 3) / (2 * iqr) if iqr else 0
        bin_width = value_range / math.ceil(max(fd_bins, math.log2(len(values)) + 1))
        points = curve(values, "value")
        return points.assign(
            n_values=len(values), curve_count=points.density * len(values) * bin_width
        )

    listings = read_table(data_dir, "listings")
    finite_values = {
        name: listings[name][np.isfinite(listings[name])] for name in SKEWED_MEASURES
    }
    return pd.concat(
        {
            name: compute_scaled_density(values)
            for name, values in finite_values.items()
        },
        names=["column_name"],
    )


def test_profile_density_matches_pandas_and_handles_empty_input(
    spark, data_dir, empty_dir
):
    assert_table_matches(
        quality.profile_density(spark, data_dir).toPandas(),
        expected_profile_curves(data_dir),
        0.01,
    )
    assert quality.profile_density(spark, empty_dir).isEmpty()


def test_audit_report_exports_steps_to_csv(spark, tmp_path):
    # Synthetic audit log.
    step = {
        "timestamp": "2024-05-01T10:00:00.5",
        "phase": "FACT",
        "output_rows": 9,
        "reason": 'a "b",\nc',
    }
    input_dir = write_tables(
        tmp_path / "in", {"audit_logs": [(4, json.dumps({"pipeline_runs": [step]}))]}
    )

    audit.audit_log_report(spark, input_dir, str(tmp_path))

    parts = (
        pd.read_csv(part, dtype=str, na_filter=False)
        for part in tmp_path.glob("reports/audit_steps/*.csv")
    )
    expected = [
        "4",
        "1",
        "2024-05-01T10:00:00.500000",
        "FACT",
        "",
        "",
        "9",
        "",
        step["reason"],
    ]
    assert pd.concat(parts).values.tolist() == [expected]
