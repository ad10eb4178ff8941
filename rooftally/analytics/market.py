"""Market trends over time and city rankings within the luxury segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.analytics.totals import COUNT_COLUMN
from rooftally.domain import LUXURY, MIN_CITY_LISTINGS
from rooftally.functions.numbers import finite
from rooftally.operators.numbering import rank_descending
from rooftally.operators.quantiles import group_quantiles
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.staging import lookup_join, pin
from rooftally.warehouse.layout import TIME
from rooftally.warehouse.star import Star

QUARTERS = ("Q1", "Q2", "Q3", "Q4")

_CITY_KEYS = ["country", "city"]
_LAST_CALENDAR_QUARTER = 4 * 9999 + 3


def daily_counts(star: Star) -> DataFrame:
    """Count fact rows per scraping date, sorted by date. Dates with no rows are omitted."""
    daily_counts = (
        star.matched(TIME)
        .groupBy("scraping_date")
        .agg(F.count("*").alias("num_properties"))
    )
    return daily_counts.orderBy("scraping_date")


def rank_luxury_cities(star: Star, min_listings: int = MIN_CITY_LISTINGS) -> DataFrame:
    """Rank cities with at least ``min_listings`` by median luxury unit price and compute their luxury share."""
    facts = star.labelled()
    luxury_facts = facts.filter(F.col("luxury_label") == LUXURY)
    medians, counts = run_concurrently(
        facts.sparkSession,
        lambda: group_quantiles(
            luxury_facts,
            "price_per_m2",
            _CITY_KEYS,
            {"luxury_median_m2": 0.5},
            many_groups=True,
        ),
        lambda: pin(
            facts.groupBy(*_CITY_KEYS)
            .agg(F.count("*").alias(COUNT_COLUMN))
            .filter(F.col(COUNT_COLUMN) >= min_listings)
        ),
    )
    city_stats = lookup_join(counts, medians, _CITY_KEYS, "inner").selectExpr(
        *_CITY_KEYS,
        COUNT_COLUMN,
        "n_values AS luxury_properties",
        f"100D * n_values / {COUNT_COLUMN} AS luxury_pct",
        "luxury_median_m2",
        "round(luxury_median_m2, 3) AS _level",
    )
    rank_partitions = {"overall_rank": [], "country_rank": ["country"]}
    ranked = rank_descending(city_stats, "_level", rank_partitions).drop("_level")
    return ranked.withColumns(
        {name: F.col(name).cast("int") for name in rank_partitions}
    )


def compute_luxury_growth(star: Star) -> DataFrame:
    """Compute luxury listing count, national luxury share and year-over-year unit price growth per city and year."""
    luxury_facts = star.labelled(TIME).filter(
        (F.col("luxury_label") == LUXURY) & F.col("year").isNotNull()
    )
    yearly_stats = luxury_facts.groupBy(*_CITY_KEYS, "year").agg(
        F.count("*").alias("luxury_properties"),
        F.avg("price_per_m2").alias("avg_price_m2"),
    )
    country_total = F.sum("luxury_properties").over(
        Window.partitionBy("country", "year")
    )
    prev_year_price = F.max("avg_price_m2").over(
        Window.partitionBy(*_CITY_KEYS).orderBy("year").rangeBetween(-1, -1)
    )
    return yearly_stats.select(
        *_CITY_KEYS,
        "year",
        "luxury_properties",
        (100 * F.col("luxury_properties") / country_total).alias("country_share_pct"),
        "avg_price_m2",
        F.try_divide("avg_price_m2", prev_year_price).alias("growth_factor"),
    )


def adjust_to_latest_index(listings: DataFrame, price_index: DataFrame) -> DataFrame:
    """Add ``index_value`` as of each listing's date and ``adjusted_price``, the price at the latest index.

    Missing quarters in the index are forward-filled first, which turns the as-of join into an equi-join
    lookup and avoids shuffling the listings.
    """
    country_window = Window.partitionBy("country").orderBy("_quarter")
    quarterly_index = _build_quarterly_index(price_index)
    valid_until = F.coalesce(F.lead("_quarter").over(country_window) - 1, "_quarter")
    filled_index = (
        quarterly_index.withColumn("_from", F.greatest("_quarter", F.lit(0)))
        .withColumn("_to", F.least(valid_until, F.lit(_LAST_CALENDAR_QUARTER)))
        .filter("_from <= _to")
        .selectExpr(
            "country", "explode(sequence(_from, _to)) AS _quarter", "index_value"
        )
    )
    latest_index = quarterly_index.groupBy("country").agg(
        F.max("_quarter").alias("_last"),
        F.max_by("index_value", "_quarter").alias("_latest"),
    )
    filled_lookup, latest_lookup = run_concurrently(
        listings.sparkSession, lambda: pin(filled_index), lambda: pin(latest_index)
    )
    listings_with_quarter = listings.withColumn(
        "_quarter", F.expr("4L * year(scraping_date) + quarter(scraping_date) - 1")
    )
    return (
        lookup_join(
            lookup_join(listings_with_quarter, filled_lookup, ["country", "_quarter"]),
            latest_lookup,
            ["country"],
        )
        .withColumn("index_value", F.expr("if(_quarter > _last, _latest, index_value)"))
        .withColumn(
            "adjusted_price",
            finite(F.col("price_eur")) * F.col("_latest") / F.col("index_value"),
        )
        .drop("_quarter", "_last", "_latest")
    )


def _build_quarterly_index(price_index: DataFrame) -> DataFrame:
    """Average the distinct valid index values into one ``index_value`` per country and sequential quarter number."""
    valid_index = price_index.dropna().filter(
        F.col("quarter").isin(*QUARTERS) & (finite(F.col("house_price_index")) > 0)
    )
    quarter_number = F.expr(
        "4L * year + try_cast(substring(quarter, 2) AS INT) - 1 AS _quarter"
    )
    return valid_index.groupBy("country", quarter_number).agg(
        F.expr("avg(DISTINCT house_price_index) AS index_value")
    )
