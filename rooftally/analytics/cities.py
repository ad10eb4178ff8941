"""City-level market analytics without outlier trimming: the city dashboard and the exploration report.

Cities and neighborhoods are grouped by name, so places with the same name in different countries are merged. Facts are
pre-aggregated by foreign key before joining dimensions, which avoids join skew when a dimension is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.analytics.dashboard import isin_or_not_null
from rooftally.analytics.totals import (
    COUNT_COLUMN,
    AVG_MEASURES,
    rank_by_stat,
    summarize,
    aggregate_totals,
    with_share,
)
from rooftally.operators.correlation import correlation_matrix
from rooftally.operators.distributions import (
    automatic_histograms,
    box_statistics,
    density,
    joint_histograms,
)
from rooftally.operators.stacking import union_all
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.staging import materialize, pin, temporary_stages
from rooftally.plans.workspace import Workspace
from rooftally.schemas import MEASURES
from rooftally.sources.csv_files import write_csv
from rooftally.warehouse.layout import (
    CITY,
    FACT_KEY,
    NEIGHBORHOOD,
    PROPERTY_TYPE,
    Dimension,
)
from rooftally.warehouse.star import Star

BAR_CHARTS = ("kpi", "city_price", "top_neighborhoods", "type_share")
PAIR_PLOT_BINS = 20


def aggregate_by_dimensions(
    star: Star, facts: DataFrame, *dimensions: Dimension
) -> DataFrame:
    """Aggregate facts by the dimensions' join keys, then join the dimension attributes, dropping unmatched facts."""
    join_keys = dict.fromkeys(
        key for dimension in dimensions for key in star.join_keys(dimension)
    )
    return star.describe(aggregate_totals(facts, *join_keys), *dimensions, how="inner")


def compute_kpis(star: Star) -> DataFrame:
    """Return a single row with the fact count and the average price, unit price and area."""
    return summarize(aggregate_totals(star.facts), [], COUNT_COLUMN, *AVG_MEASURES)


def city_prices(star: Star) -> DataFrame:
    """Return the average price per city, in descending order."""
    return rank_by_stat(
        aggregate_by_dimensions(star, star.facts, CITY), ["city"], "avg_price"
    )


def filter_facts(
    star: Star, cities: Sequence[str] | None, property_types: Sequence[str] | None
) -> DataFrame:
    """Filter facts by city and property type. A filter of None matches any non-null value."""
    return star.matched(CITY, PROPERTY_TYPE).filter(
        isin_or_not_null("city", cities)
        & isin_or_not_null("property_type", property_types)
    )


def build_scatter_points(star: Star, filtered_facts: DataFrame) -> DataFrame:
    """Return an area vs. price point, with tooltip columns, for each row from :func:`filter_facts`."""
    point_cols = (
        "city",
        "neighborhood",
        "property_type",
        "area_m2",
        "price_eur",
        "bedrooms",
        "price_per_m2",
    )
    return star.describe(filtered_facts, NEIGHBORHOOD).select(FACT_KEY, *point_cols)


def top_neighborhoods_by_unit_price(
    star: Star, facts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` neighborhoods in ``facts`` by average unit price."""
    return rank_by_stat(
        aggregate_by_dimensions(star, facts, NEIGHBORHOOD, CITY),
        ["city", "neighborhood"],
        "avg_price_m2",
        top_n,
    )


def compute_type_shares(facts_with_type: DataFrame) -> DataFrame:
    """Return each property type's row count and its percentage of the input rows."""
    counts = pin(
        aggregate_totals(
            facts_with_type, F.lit("property_type").alias("section"), "property_type"
        )
    )
    return with_share(counts, "section").select(
        "property_type", COUNT_COLUMN, "share_pct"
    )


def compute_city_unit_price_box_stats(star: Star) -> DataFrame:
    """Compute box plot statistics of the unit price per city."""
    return box_statistics(
        star.matched(CITY), "price_per_m2", ["city"], many_groups=True
    )


def pair_plot(star: Star, num_bins: int = PAIR_PLOT_BINS) -> DataFrame:
    """Compute a 2D histogram for every pair of measures, per city."""
    return joint_histograms(star.matched(CITY), MEASURES, ["city"], num_bins)


def compute_market_breakdown(star: Star) -> DataFrame:
    """Compute the listing count, share and average price by city, by neighborhood and by property type."""

    def build_section(dimension: Dimension) -> DataFrame:
        name_col = dimension.natural_key[0]
        summary = summarize(
            aggregate_by_dimensions(star, star.facts, dimension),
            [name_col],
            COUNT_COLUMN,
            "avg_price",
        )
        return summary.select(
            F.lit(name_col).alias("section"),
            F.col(name_col).alias("name"),
            COUNT_COLUMN,
            "avg_price",
        )

    sections = materialize(
        union_all(map(build_section, (CITY, NEIGHBORHOOD, PROPERTY_TYPE)))
    )
    return with_share(sections, "section").select(
        "section", "name", COUNT_COLUMN, "share_pct", "avg_price"
    )


@temporary_stages()
def refresh_city_dashboard(
    star: Star,
    workspace: Workspace,
    cities: Sequence[str] | None = None,
    property_types: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Write the panels to ``city_dashboard/``, export the unfiltered wide view as CSV, and return the panels.

    The city and property type filters apply only to the scatter points, their count, the neighborhood ranking and the type shares.
    """
    filtered_facts = filter_facts(star, cities, property_types)
    panel_builders = {
        "unit_price_boxes": lambda: compute_city_unit_price_box_stats(star),
        "kpi": lambda: compute_kpis(star).unpivot(
            [], [COUNT_COLUMN, *AVG_MEASURES], "figure", "value"
        ),
        "city_price": lambda: city_prices(star),
        "top_neighborhoods": lambda: top_neighborhoods_by_unit_price(
            star, filtered_facts
        ),
        "type_share": lambda: compute_type_shares(filtered_facts).drop(COUNT_COLUMN),
        "points": lambda: build_scatter_points(star, filtered_facts),
        "selected_count": lambda: filtered_facts.agg(
            F.count("*").alias("selected_count")
        ),
    }
    panels, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.store_all("city_dashboard", panel_builders),
        lambda: write_csv(star.wide_view(), workspace.path("exports", "wide_view")),
    )
    return panels


@temporary_stages()
def write_exploration(star: Star, workspace: Workspace) -> dict[str, DataFrame]:
    """Write the exploration tables, including outliers, to ``exploration/`` and return the stored tables."""
    facts = star.facts
    return workspace.store_all(
        "exploration",
        {
            "sections": lambda: compute_market_breakdown(star),
            "price_histogram": lambda: automatic_histograms(facts, ["price_eur"]),
            "price_density": lambda: density(facts, "price_eur", []),
            "box_unit_price_by_city": lambda: compute_city_unit_price_box_stats(star),
            "box_price_by_bedrooms": lambda: box_statistics(
                facts.dropna(subset="bedrooms"), "price_eur", ["bedrooms"]
            ),
            "correlations": lambda: correlation_matrix(facts, MEASURES),
        },
    )
