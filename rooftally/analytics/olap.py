"""OLAP workbook reports. Each takes pre-aggregated fact totals grouped by at least the report's keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.analytics.totals import (
    COUNT_COLUMN,
    build_stat_columns,
    summarize,
    aggregate_totals,
)
from rooftally.domain import LUXURY, MIN_CITY_LISTINGS
from rooftally.operators.stacking import union_all
from rooftally.plans.staging import create_local_df, materialize
from rooftally.schemas import LONG, schema
from rooftally.warehouse.layout import PROPERTY_TYPE, TIME
from rooftally.warehouse.star import Star

SEGMENT_KEYS = ("country", "luxury_label")
CUBE_KEYS = ("country", "property_type", "luxury_label")
WORKBOOK_KEYS = ("year", "country", "city", "property_type", "luxury_label")


def luxury_by_country(totals: DataFrame) -> DataFrame:
    """Return average luxury prices and listing counts per country, sorted by average price descending."""
    report = summarize(
        _filter_luxury(totals),
        SEGMENT_KEYS,
        "avg_price",
        "avg_price_m2",
        COUNT_COLUMN,
        rounded=True,
    )
    return report.orderBy(F.desc("avg_price"), "country")


def dearest_cities(
    totals: DataFrame, top: int = 15, min_listings: int = MIN_CITY_LISTINGS
) -> DataFrame:
    """Return the top cities by average price, requiring ``min_listings`` listings for a meaningful average."""
    report = summarize(
        totals,
        ["country", "city"],
        "avg_price",
        "avg_price_m2",
        COUNT_COLUMN,
        rounded=True,
    )
    return (
        report.filter(F.col(COUNT_COLUMN) >= min_listings)
        .orderBy(F.desc("avg_price"), "country", "city")
        .limit(top)
    )


def luxury_by_type(totals: DataFrame) -> DataFrame:
    """Return the luxury listing count and average price per property type, sorted by count descending."""
    report = summarize(
        _filter_luxury(totals),
        ["property_type", "luxury_label"],
        COUNT_COLUMN,
        "avg_price",
        rounded=True,
    )
    return report.orderBy(F.desc(COUNT_COLUMN), "property_type")


def yearly_prices(totals: DataFrame) -> DataFrame:
    """Return the average price and listing count by year and country."""
    return summarize(
        totals, ["year", "country"], "avg_price", COUNT_COLUMN, rounded=True
    ).orderBy("year", "country")


def segment_comparison(totals: DataFrame) -> DataFrame:
    """Compare the luxury and standard segments within each country."""
    report = summarize(
        totals,
        SEGMENT_KEYS,
        "avg_price",
        "avg_price_m2",
        "avg_area",
        COUNT_COLUMN,
        rounded=True,
    )
    return report.orderBy(*SEGMENT_KEYS)


def segment_rollup(totals: DataFrame) -> DataFrame:
    """Roll up by country and segment; ``grouping_level`` distinguishes subtotals from null countries."""
    # A rollup of empty input returns no rows, so add a zero-count row to always get a grand total.
    padded = union_all(
        [
            totals,
            create_local_df(
                totals.sparkSession, [(0,)], schema(**{COUNT_COLUMN: LONG})
            ),
        ]
    )
    report = padded.rollup(*SEGMENT_KEYS).agg(
        _grouping_level(),
        *build_stat_columns("avg_price", "avg_price_m2", COUNT_COLUMN),
    )
    report = report.filter(
        f"{COUNT_COLUMN} > 0 OR grouping_level = {2 ** len(SEGMENT_KEYS) - 1}"
    )
    return report.orderBy(*SEGMENT_KEYS, F.desc("grouping_level"))


def type_cube(totals: DataFrame) -> DataFrame:
    """Compute the cube over country, property type and segment, including all subtotals."""
    report = totals.cube(*CUBE_KEYS).agg(
        _grouping_level(), *build_stat_columns("avg_price", COUNT_COLUMN)
    )
    return report.orderBy(*CUBE_KEYS, F.desc("grouping_level"))


REPORTS = {
    "luxury_by_country": luxury_by_country,
    "top_cities_min_support": dearest_cities,
    "luxury_by_type": luxury_by_type,
    "yearly_price_by_country": yearly_prices,
    "segment_comparison": segment_comparison,
    "rollup_country_segment": segment_rollup,
    "cube_country_type_segment": type_cube,
}


def build_workbook(star: Star) -> DataFrame:
    """Union all reports. They share one aggregation of the fact table, so their totals are always consistent."""
    totals = materialize(
        aggregate_totals(star.labelled(PROPERTY_TYPE, TIME), *WORKBOOK_KEYS)
    )
    workbook = union_all(
        build_report(totals).withColumn("report", F.lit(name))
        for name, build_report in REPORTS.items()
    )
    return workbook.select(
        "report",
        *WORKBOOK_KEYS,
        "grouping_level",
        "avg_price",
        "avg_price_m2",
        "avg_area",
        COUNT_COLUMN,
    )


def _filter_luxury(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("luxury_label") == LUXURY)


def _grouping_level() -> Column:
    return F.grouping_id().cast("int").alias("grouping_level")
