"""Data for the exploratory figures. Most use *trimmed* facts, which exclude upper outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rooftally.analytics.totals import COUNT_COLUMN, rank_by_stat, aggregate_totals
from rooftally.domain import TRIM_QUANTILE
from rooftally.functions.numbers import finite
from rooftally.operators.correlation import correlation_matrix
from rooftally.operators.distributions import (
    box_statistics,
    density,
    histogram,
    density_aggregates,
)
from rooftally.operators.missing import null_mask
from rooftally.operators.outliers import (
    trim_upper_quantile,
    within_limits,
    within_upper_quantile,
)
from rooftally.operators.sampling import DEFAULT_SEED, sample_fixed_size
from rooftally.operators.segments import (
    THRESHOLD_COLUMN,
    label_luxury,
    thresholds_and_quantiles,
)
from rooftally.operators.stacking import union_all
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.staging import broadcast_if_small, pin, temporary_stages
from rooftally.plans.workspace import Workspace
from rooftally.schemas import SKEWED_MEASURES, MEASURES
from rooftally.warehouse.layout import CITY, FACT_KEY, PROPERTY_TYPE, SEGMENT, Dimension
from rooftally.warehouse.star import Star

PRICE_BINS = 60
TOP_CITIES = 20
TOP_TYPES = 10
SAMPLE_POINTS = 5_000
BAR_CHARTS = ("country_price", "top_cities", "top_types", "segments")

_CORRELATION_COLUMNS = (*MEASURES, THRESHOLD_COLUMN)


def get_trimmed_facts(star: Star, *dimensions: Dimension) -> DataFrame:
    """Return facts with price, area and unit price at or below the 99th percentile, joined to city and ``dimensions``."""
    return star.wide(CITY, *dimensions).filter(
        within_upper_quantile(star.facts, SKEWED_MEASURES)
    )


def get_trimmed_labelled_facts(star: Star) -> DataFrame:
    """Like :func:`get_trimmed_facts`, but with luxury labels assigned before trimming."""
    labelled_facts, trim_filter = _get_labelled_facts_and_trim_filter(star)
    return labelled_facts.filter(trim_filter)


def country_prices(totals: DataFrame) -> DataFrame:
    """Return the average price per country, in descending order."""
    return rank_by_stat(totals, ["country"], "avg_price")


def top_cities(totals: DataFrame, top_n: int = TOP_CITIES) -> DataFrame:
    """Return the ``top_n`` cities by average price, with no minimum listing count."""
    return rank_by_stat(totals, ["country", "city"], "avg_price", top_n)


def type_counts(totals: DataFrame, top_n: int | None = None) -> DataFrame:
    """Return the listing count per property type, in descending order."""
    return rank_by_stat(totals, ["property_type"], COUNT_COLUMN, top_n)


def count_by_segment(totals: DataFrame) -> DataFrame:
    """Return the listing count per country and segment."""
    return rank_by_stat(totals, ["country", "luxury_label"], COUNT_COLUMN)


def price_histogram(
    facts: DataFrame,
    num_bins: int = PRICE_BINS,
    extremes: Sequence[float] | None = None,
) -> DataFrame:
    """Compute a price histogram per country, using the same bin edges for all countries."""
    return histogram(
        _filter_known_country(facts), "price_eur", ["country"], num_bins, extremes
    )


def price_density(
    facts: DataFrame, density_stats: DataFrame | None = None
) -> DataFrame:
    """Estimate the price density curve per country."""
    return density(
        _filter_known_country(facts), "price_eur", ["country"], shapes=density_stats
    )


def unit_price_boxes(labelled_facts: DataFrame) -> DataFrame:
    """Compute box plot statistics of the unit price by country and segment."""
    return box_statistics(
        _filter_known_country(labelled_facts),
        "price_per_m2",
        ["country", "luxury_label"],
    )


def compute_bedroom_price_box_stats(facts: DataFrame) -> DataFrame:
    """Compute box plot statistics of the price by bedrooms and country, excluding bedroom counts above the 99th percentile."""
    return box_statistics(
        _filter_known_country(trim_upper_quantile(facts, ["bedrooms"])),
        "price_eur",
        ["bedrooms", "country"],
    )


def compute_correlations(
    labelled_facts: DataFrame, means: Sequence[float] | None = None
) -> DataFrame:
    """Compute the correlation matrix of the measures and the country's luxury threshold."""
    return correlation_matrix(labelled_facts, _CORRELATION_COLUMNS, means)


def sample_scatter_points(
    labelled_facts: DataFrame,
    sample_size: int = SAMPLE_POINTS,
    seed: int = DEFAULT_SEED,
    total: int | None = None,
) -> DataFrame:
    """Return a fixed-size sample of labelled area vs. price points, small enough to plot."""
    points = labelled_facts.select(
        FACT_KEY, "area_m2", "price_eur", "country", "luxury_label"
    )
    return sample_fixed_size(points, sample_size, FACT_KEY, seed, total)


@temporary_stages()
def write_figure_tables(star: Star, workspace: Workspace) -> dict[str, DataFrame]:
    """Write one table per figure to ``figures/`` and return the stored tables.

    The luxury thresholds and trim limits share one quantile computation. One scan aggregates the totals for the
    bar charts, and another computes the counts, min/max values and means that the other figures reuse.
    """
    labelled_facts, trim_filter = _get_labelled_facts_and_trim_filter(star)
    trimmed_facts = star.wide(CITY).filter(trim_filter)
    trimmed_labelled_facts = labelled_facts.filter(trim_filter)
    box_plot_builders = {
        "box_price_by_bedrooms": lambda: compute_bedroom_price_box_stats(trimmed_facts),
        "box_unit_price_by_segment": lambda: unit_price_boxes(trimmed_labelled_facts),
    }

    def store_distributions() -> dict[str, DataFrame]:
        stats = _compute_summary_stats(labelled_facts.withColumn("kept", trim_filter))
        distribution_builders = {
            "price_density": lambda: price_density(trimmed_facts, stats.price_shapes),
            "price_histogram": lambda: price_histogram(
                trimmed_facts, extremes=stats.price_extremes
            ),
            "correlation_matrix": lambda: compute_correlations(
                trimmed_labelled_facts, stats.means
            ),
            "scatter_sample": lambda: sample_scatter_points(
                trimmed_labelled_facts, total=stats.n_kept
            ),
            "null_mask": lambda: null_mask(
                sample_fixed_size(
                    star.facts, SAMPLE_POINTS, FACT_KEY, total=stats.n_facts
                ),
                FACT_KEY,
            ),
        }
        return workspace.store_all("figures", distribution_builders)

    def store_bar_charts() -> dict[str, DataFrame]:
        group_keys = (
            "country",
            "city",
            "property_type",
            "luxury_label",
            trim_filter.alias("kept"),
        )
        totals = pin(
            aggregate_totals(star.describe(labelled_facts, PROPERTY_TYPE), *group_keys)
        )
        chart_builders = {
            "country_price": lambda: country_prices(totals.filter("kept")),
            "top_cities": lambda: top_cities(totals.filter("kept")),
            "top_types": lambda: type_counts(totals.filter("kept"), TOP_TYPES),
            "segments": lambda: count_by_segment(totals),
        }
        return workspace.store_all("figures", chart_builders)

    bar_charts, distributions, box_plots = run_concurrently(
        workspace.spark,
        store_bar_charts,
        store_distributions,
        lambda: workspace.store_all("figures", box_plot_builders),
    )
    return bar_charts | distributions | box_plots


def union_bar_charts(
    charts: Mapping[str, DataFrame], chart_col: str, group_col: str
) -> DataFrame:
    """Union bar charts into one long-format table of chart name, ``group_col``, ``label`` and ``value``.

    Each chart's last column becomes ``value``. Its first key other than ``group_col``, if any, becomes ``label``.
    """

    def normalize_chart(name: str, chart: DataFrame) -> DataFrame:
        *key_cols, value_col = chart.columns
        label_expr = next((key for key in key_cols if key != group_col), "string(NULL)")
        return chart.select(
            F.lit(name).alias(chart_col),
            F.expr(
                f"{group_col if group_col in key_cols else 'string(NULL)'} AS {group_col}"
            ),
            F.expr(f"{label_expr} AS label"),
            F.expr(f"double({value_col}) AS value"),
        )

    return union_all(normalize_chart(name, chart) for name, chart in charts.items())


def _get_labelled_facts_and_trim_filter(star: Star) -> tuple[DataFrame, Column]:
    if SEGMENT in star.dimensions:
        return star.labelled(), within_upper_quantile(star.facts, SKEWED_MEASURES)
    facts_with_city = star.wide(CITY)
    thresholds, limits = thresholds_and_quantiles(
        facts_with_city, SKEWED_MEASURES, {"limit": TRIM_QUANTILE}
    )
    return label_luxury(facts_with_city, thresholds), within_limits(limits)


class _SummaryStats(NamedTuple):
    n_facts: int
    n_kept: int
    means: Sequence[float]
    price_extremes: Sequence[float | None]
    price_shapes: DataFrame


def _compute_summary_stats(facts: DataFrame) -> _SummaryStats:
    """Precompute the total row count, plus overall and per-country statistics for the rows flagged as ``kept``."""
    means = F.array(
        *(F.zeroifnull(F.avg(finite(F.col(name)))) for name in _CORRELATION_COLUMNS)
    ).alias("means")
    group_stats = pin(
        facts.withColumn(
            "placed_price",
            F.when(F.col("country").isNotNull(), finite(F.col("price_eur"))),
        )
        .groupingSets([["kept"], ["kept", "country"]], "kept", "country")
        .agg(
            F.grouping("country").alias("overall"),
            F.count("*").alias("rows"),
            means,
            *density_aggregates("placed_price"),
        )
    )
    overall_rows = group_stats.filter("overall = 1").collect()
    empty_stats = Row(
        rows=0, means=[0.0] * len(_CORRELATION_COLUMNS), _low=None, _high=None
    )
    trimmed_stats = next((row for row in overall_rows if row.kept), empty_stats)
    density_stats = broadcast_if_small(group_stats).filter(
        "kept AND country IS NOT NULL"
    )
    return _SummaryStats(
        sum(row.rows for row in overall_rows),
        trimmed_stats.rows,
        trimmed_stats.means,
        (trimmed_stats["_low"], trimmed_stats["_high"]),
        density_stats,
    )


def _filter_known_country(facts: DataFrame) -> DataFrame:
    return facts.filter("country IS NOT NULL")
