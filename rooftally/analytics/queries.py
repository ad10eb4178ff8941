"""Named market analysis queries over a data directory.

Queries that write output use ``output_dir``, or scratch storage if it is not set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rooftally.analytics import cities, dashboard, estimates, figures, market, olap
from rooftally.analytics.dashboard import DEFAULT_SELECTION, Selection
from rooftally.analytics.totals import aggregate_totals
from rooftally.domain import LUXURY, NETHERLANDS, SPAIN
from rooftally.operators.missing import nullify_non_finite
from rooftally.operators.outliers import trim_upper_quantile
from rooftally.plans.workspace import Workspace
from rooftally.schemas import CATEGORY_COLUMNS, MEASURES, ROW_NO
from rooftally.sources.tables import load_table
from rooftally.warehouse.explorer import SqlExplorer
from rooftally.warehouse.layout import CITY, FACT_KEY, PROPERTY_TYPE, TIME
from rooftally.warehouse.star import Star

EURO_COUNTRIES = (SPAIN.country, NETHERLANDS.country)
EURO_LUXURY_HOMES = Selection(
    EURO_COUNTRIES,
    property_types=("Apartment", "Penthouse", "Villa"),
    segments=(LUXURY,),
)


def luxury_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average luxury prices and listing counts per country."""
    return olap.luxury_by_country(_aggregate_by_segment(spark, data_dir))


def top_cities_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cities by average price among those with at least 30 listings."""
    star = Star.from_data_dir(spark, data_dir)
    return olap.dearest_cities(
        star.describe(aggregate_totals(star.facts, CITY.key), CITY)
    )


def luxury_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the luxury listing count and average price per property type."""
    return olap.luxury_by_type(_aggregate_by_type(spark, data_dir))


def yearly_price_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price and listing count by year and country."""
    return olap.yearly_prices(
        aggregate_totals(
            Star.from_data_dir(spark, data_dir).wide(CITY, TIME), "year", "country"
        )
    )


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's luxury and standard segments by price, unit price, area and listing count."""
    return olap.segment_comparison(_aggregate_by_segment(spark, data_dir))


def rollup_country_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up average prices and listing counts by country and segment, with subtotals and a grand total."""
    return olap.segment_rollup(_aggregate_by_segment(spark, data_dir))


def cube_country_type_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cube of average price and listing count over country, property type and segment."""
    return olap.type_cube(_aggregate_by_type(spark, data_dir))


def olap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and the wide view for SQL queries and return the union of all seven OLAP reports."""
    star = Star.from_data_dir(spark, data_dir)
    SqlExplorer(spark, star).offer()
    return olap.build_workbook(star)


def facet_values(
    spark: SparkSession, data_dir: str, countries: Sequence[str] | None = EURO_COUNTRIES
) -> DataFrame:
    """Return the dashboard's filter options and default price range, with cities limited to ``countries``."""
    return dashboard.get_facet_values(Star.from_data_dir(spark, data_dir), countries)


def kpi_filtered(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the dashboard KPIs for a selection."""
    facts = dashboard.selected_facts(Star.from_data_dir(spark, data_dir), selection)
    return dashboard.headline_figures(aggregate_totals(facts, *olap.SEGMENT_KEYS))


def trim_after_filter(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the dashboard's area vs. price scatter points, trimming the top 1% of prices after filtering."""
    trimmed_facts = trim_upper_quantile(
        dashboard.selected_facts(Star.from_data_dir(spark, data_dir), selection),
        ["price_eur"],
    )
    return trimmed_facts.select(
        FACT_KEY, *dashboard.FACETS, "area_m2", "price_eur", "price_per_m2"
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Write all market dashboard panels for a selection and return the bar chart data."""
    panels = dashboard.refresh_dashboard(
        Star.from_data_dir(spark, data_dir), Workspace(spark, output_dir), selection
    )
    return figures.union_bar_charts(
        {name: panels[name] for name in dashboard.BAR_CHARTS}, "panel", "country"
    )


def filtered_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = EURO_LUXURY_HOMES,
) -> DataFrame:
    """Export the filtered wide view as CSV, read it back and return its main columns."""
    export_dir = Workspace(spark, output_dir).path("exports", "selection")
    exported_df = dashboard.export_selection(
        Star.from_data_dir(spark, data_dir), export_dir, selection
    )
    return exported_df.select(
        FACT_KEY,
        "source_record_id",
        *CATEGORY_COLUMNS,
        "luxury_label",
        "scraping_date",
        *MEASURES,
    )


def city_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city_names: Sequence[str] | None = None,
    property_types: Sequence[str] | None = None,
) -> DataFrame:
    """Write all city dashboard panels and return the KPIs and bar chart data."""
    star = Star.from_data_dir(spark, data_dir)
    panels = cities.refresh_city_dashboard(
        star, Workspace(spark, output_dir), city_names, property_types
    )
    return figures.union_bar_charts(
        {name: panels[name] for name in cities.BAR_CHARTS}, "panel", "city"
    )


def city_dashboard_points(
    spark: SparkSession,
    data_dir: str,
    city_names: Sequence[str] | None = None,
    property_types: Sequence[str] | None = None,
) -> DataFrame:
    """Return all area vs. price scatter points for the city dashboard's selection, with the selected row count."""
    star = Star.from_data_dir(spark, data_dir)
    filtered_facts = cities.filter_facts(star, city_names, property_types)
    return cities.build_scatter_points(star, filtered_facts).selectExpr(
        "*", f"{filtered_facts.count()}L AS selected_count"
    )


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact row count and the average price, unit price and area."""
    return cities.compute_kpis(Star.from_data_dir(spark, data_dir))


def avg_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price per city name in descending order, including outliers."""
    return cities.city_prices(Star.from_data_dir(spark, data_dir))


def top_neighborhoods(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top neighborhoods by average unit price."""
    star = Star.from_data_dir(spark, data_dir)
    return cities.top_neighborhoods_by_unit_price(star, star.facts, top)


def type_counts_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and market share of each property type."""
    return cities.compute_type_shares(
        Star.from_data_dir(spark, data_dir).matched(PROPERTY_TYPE)
    )


def exploration_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the untrimmed exploration report and return count, share and average price by location and type."""
    return cities.write_exploration(
        Star.from_data_dir(spark, data_dir), Workspace(spark, output_dir)
    )["sections"]


def box_unit_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of unit price per city, including outliers."""
    return cities.compute_city_unit_price_box_stats(Star.from_data_dir(spark, data_dir))


def pairwise_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pair plot data: 2D histogram counts for every pair of measures, per city."""
    return cities.pair_plot(Star.from_data_dir(spark, data_dir))


def figure_tables_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables for all exploratory figures and return the bar chart data."""
    tables = figures.write_figure_tables(
        Star.from_data_dir(spark, data_dir), Workspace(spark, output_dir)
    )
    return figures.union_bar_charts(
        {name: tables[name] for name in figures.BAR_CHARTS}, "figure", "country"
    )


def avg_price_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price per country in descending order, excluding outliers."""
    return figures.country_prices(
        aggregate_totals(
            figures.get_trimmed_facts(Star.from_data_dir(spark, data_dir)), "country"
        )
    )


def top_cities(
    spark: SparkSession, data_dir: str, top: int = figures.TOP_CITIES
) -> DataFrame:
    """Return the top cities by average price, excluding outliers, with no minimum listing count."""
    return figures.top_cities(
        aggregate_totals(
            figures.get_trimmed_facts(Star.from_data_dir(spark, data_dir)),
            "country",
            "city",
        ),
        top,
    )


def top_property_types(
    spark: SparkSession, data_dir: str, top: int = figures.TOP_TYPES
) -> DataFrame:
    """Return the most common property types, excluding outliers."""
    facts = figures.get_trimmed_facts(
        Star.from_data_dir(spark, data_dir), PROPERTY_TYPE
    )
    return figures.type_counts(aggregate_totals(facts, "property_type"), top)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count luxury and standard listings per country."""
    return figures.count_by_segment(_aggregate_by_segment(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price histogram per country over 60 shared bins, excluding outliers."""
    return figures.price_histogram(
        figures.get_trimmed_facts(Star.from_data_dir(spark, data_dir))
    )


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a smoothed price density estimate per country, excluding outliers."""
    return figures.price_density(
        figures.get_trimmed_facts(Star.from_data_dir(spark, data_dir))
    )


def box_unit_price_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of unit price by country and segment, excluding outliers."""
    return figures.unit_price_boxes(
        figures.get_trimmed_labelled_facts(Star.from_data_dir(spark, data_dir))
    )


def box_price_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of price by bedroom count and country, excluding outliers."""
    return figures.compute_bedroom_price_box_stats(
        figures.get_trimmed_facts(Star.from_data_dir(spark, data_dir))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the measures and the luxury threshold, excluding outliers."""
    return figures.compute_correlations(
        figures.get_trimmed_labelled_facts(Star.from_data_dir(spark, data_dir))
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 5,000 labelled area vs. price points, excluding outliers."""
    return figures.sample_scatter_points(
        figures.get_trimmed_labelled_facts(Star.from_data_dir(spark, data_dir))
    )


def daily_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily time series of listing counts."""
    return market.daily_counts(Star.from_data_dir(spark, data_dir))


def city_luxury_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's luxury share and median luxury unit price, ranked by price per country and overall."""
    return market.rank_luxury_cities(Star.from_data_dir(spark, data_dir))


def city_luxury_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year growth of each city's luxury segment."""
    return market.compute_luxury_growth(Star.from_data_dir(spark, data_dir))


def index_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each listing's price to its country's latest house price index."""
    prices = nullify_non_finite(
        load_table(spark, data_dir, "listings").select(
            ROW_NO, "country", "scraping_date", "price_eur"
        )
    )
    return market.adjust_to_latest_index(
        prices, load_table(spark, data_dir, "price_index")
    )


def approx_luxury_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's luxury threshold and count the listings at or above it."""
    return estimates.estimate_luxury_thresholds(load_table(spark, data_dir, "listings"))


def approx_city_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit-price quartiles of every city in the listings."""
    return estimates.estimate_quartiles(
        load_table(spark, data_dir, "listings"), "price_per_m2", ["country", "city"]
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of the listings' ID and category columns, per year and overall."""
    return estimates.estimate_cardinalities(
        load_table(spark, data_dir, "listings"), ["property_id", *CATEGORY_COLUMNS]
    )


def _aggregate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_totals(
        Star.from_data_dir(spark, data_dir).labelled(), *olap.SEGMENT_KEYS
    )


def _aggregate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_totals(
        Star.from_data_dir(spark, data_dir).labelled(PROPERTY_TYPE), *olap.CUBE_KEYS
    )
