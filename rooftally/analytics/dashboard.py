"""Market dashboard: filter options, the user's filter selection, and the panels computed from it."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.analytics import figures
from rooftally.analytics.totals import (
    COUNT_COLUMN,
    AVG_MEASURES,
    build_stat_columns,
    aggregate_totals,
)
from rooftally.domain import LUXURY, TRIM_QUANTILE
from rooftally.operators.numbering import add_row_numbers
from rooftally.operators.outliers import within_upper_quantile
from rooftally.operators.quantiles import column_quantiles
from rooftally.operators.segments import THRESHOLD_COLUMN
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.staging import create_local_df, pin, temporary_stages
from rooftally.plans.workspace import Workspace
from rooftally.schemas import MEASURES, TEXT, schema
from rooftally.sources.csv_files import read_csv, write_csv
from rooftally.warehouse.layout import FACT_KEY, PROPERTY_TYPE
from rooftally.warehouse.star import Star

BAR_CHARTS = ("country_price", "top_cities", "type_counts", "segments")
TOP_CITIES = 15
FACETS = ("country", "city", "property_type", "luxury_label")


@dataclass(frozen=True)
class Selection:
    """Dashboard filters selected by the user. None matches any non-null value, and an empty list matches nothing.

    ``price_range`` is inclusive at both ends and defaults to :func:`default_price_range`.
    """

    countries: Sequence[str] | None = None
    cities: Sequence[str] | None = None
    property_types: Sequence[str] | None = None
    segments: Sequence[str] | None = None
    price_range: tuple[float, float] | None = None


DEFAULT_SELECTION = Selection()


def isin_or_not_null(column: str, allowed_values: Sequence[str] | None) -> Column:
    """Return a predicate that the column is in ``allowed_values``, or is non-null if ``allowed_values`` is None."""
    return (
        F.col(column).isNotNull()
        if allowed_values is None
        else F.col(column).isin(list(allowed_values))
    )


def default_price_range(star: Star) -> tuple[int, int] | None:
    """Return the minimum and 99th percentile price in whole euros, or None if there are no facts."""
    quantiles = column_quantiles(
        star.facts, ["price_eur"], {"low": 0.0, "high": TRIM_QUANTILE}
    )["price_eur"]
    return (
        (int(round(quantiles.low, 4)), int(round(quantiles.high, 4)))
        if quantiles.n_values
        else None
    )


def selected_facts(star: Star, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Return the facts that match ``selection``, with their luxury label, city and property type."""
    facts, price_range = run_concurrently(
        star.facts.sparkSession,
        lambda: star.labelled(PROPERTY_TYPE),
        lambda: selection.price_range or default_price_range(star),
    )
    facet_filters = (
        selection.countries,
        selection.cities,
        selection.property_types,
        selection.segments,
    )
    conditions = [
        isin_or_not_null(facet, values)
        for facet, values in zip(FACETS, facet_filters, strict=True)
    ]
    if price_range:
        conditions.append(F.col("price_eur").between(*map(float, price_range)))
    return facts.filter(reduce(operator.and_, conditions))


def get_facet_values(star: Star, countries: Sequence[str] | None = None) -> DataFrame:
    """Return each filter's options with their sort position, plus the price range. Cities are limited to ``countries``."""
    spark = star.facts.sparkSession
    facts, price_range = run_concurrently(
        spark, lambda: star.labelled(PROPERTY_TYPE), lambda: default_price_range(star)
    )
    combinations = (
        facts.select(*FACETS)
        .distinct()
        .withColumn(
            "city", F.when(isin_or_not_null("country", countries), F.col("city"))
        )
    )
    facet_values = (
        combinations.unpivot([], list(FACETS), "facet", "value").dropna().distinct()
    )
    price_bounds = zip(
        ("price_min", "price_max"), map(str, price_range or ()), strict=False
    )
    options = facet_values.unionByName(
        create_local_df(spark, price_bounds, schema(facet=TEXT, value=TEXT))
    )
    numbered = add_row_numbers(options, ["value"], "position", ["facet"])
    return numbered.withColumn("position", F.col("position").cast("int"))


def headline_figures(totals: DataFrame) -> DataFrame:
    """Roll up totals by country and segment into one KPI row: count, average prices, luxury share and most expensive country."""
    sums = [
        F.sum(name).alias(name)
        for name in (
            COUNT_COLUMN,
            *(f"sum_{measure}" for measure in AVG_MEASURES.values()),
        )
    ]
    luxury_count = F.sum(
        F.when(F.col("luxury_label") == LUXURY, F.col(COUNT_COLUMN)).otherwise(0)
    ).alias("luxury")
    return (
        totals.groupBy("country")
        .agg(*sums, luxury_count)
        .agg(
            *build_stat_columns(COUNT_COLUMN, "avg_price", "avg_price_m2"),
            F.expr(f"100D * sum(luxury) / sum({COUNT_COLUMN}) AS luxury_pct"),
            F.expr(
                f"min_by(country, struct(-sum_price_eur / {COUNT_COLUMN}, country)) AS dearest_country"
            ),
        )
    )


@temporary_stages()
def refresh_dashboard(
    star: Star, workspace: Workspace, selection: Selection = DEFAULT_SELECTION
) -> dict[str, DataFrame]:
    """Write all panels for ``selection`` to ``dashboard/`` and return the stored tables.

    KPIs and counts cover the whole selection. Price charts exclude prices above the selection's 99th percentile.
    """
    facts = selected_facts(star, selection)
    trim_filter = within_upper_quantile(facts, ["price_eur"])
    totals, points = run_concurrently(
        workspace.spark,
        lambda: pin(aggregate_totals(facts, *FACETS, trim_filter.alias("plotted"))),
        lambda: workspace.store(
            facts.filter(trim_filter).select(
                FACT_KEY, *FACETS, *MEASURES, THRESHOLD_COLUMN
            ),
            "dashboard",
            "points",
        ),
    )
    panels = workspace.store_all(
        "dashboard",
        {
            "unit_price_boxes": lambda: figures.unit_price_boxes(points),
            "price_histogram": lambda: figures.price_histogram(points),
            "correlations": lambda: figures.compute_correlations(points),
            "headline": lambda: headline_figures(totals),
            "country_price": lambda: figures.country_prices(totals.filter("plotted")),
            "top_cities": lambda: figures.top_cities(
                totals.filter("plotted"), TOP_CITIES
            ),
            "type_counts": lambda: figures.type_counts(totals),
            "segments": lambda: figures.count_by_segment(totals),
        },
    )
    return {**panels, "points": points}


def export_selection(
    star: Star, output_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Write the selected rows of the wide view as CSV, then read the export back and return it."""
    export_df = star.wide_view(selected_facts(star, selection))
    write_csv(export_df, output_dir)
    return read_csv(
        export_df.sparkSession, output_dir, export_df.schema, keep_markers=True
    )
