"""Named queries that model, load and query the warehouse from a data directory.

Any output is written under ``output_dir``, or to scratch storage if none is given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rooftally.etl.clean import fill_missing_dates, run_cleaning, tidy_text
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.staging import create_local_df, store
from rooftally.plans.storage import has_success_marker
from rooftally.plans.workspace import DEFAULT_RUN_DATE, Workspace
from rooftally.schemas import LONG, TEXT, schema
from rooftally.sources.tables import STORED_TABLE_NAMES, load_table
from rooftally.warehouse import constraints
from rooftally.warehouse.deliveries import append_delivery
from rooftally.warehouse.dimensions import extract_members, upsert_cities
from rooftally.warehouse.explorer import SqlExplorer
from rooftally.warehouse.layout import (
    CITY,
    FACT_KEY,
    FACT_TABLE,
    NEIGHBORHOOD,
    SEGMENT,
    BASE_LAYOUT,
    TIME,
)
from rooftally.warehouse.loading import Warehouse
from rooftally.warehouse.model import build_dimensions, build_star
from rooftally.warehouse.relabelling import resegment
from rooftally.warehouse.star import Star

SEGMENT_PRICES_STATEMENT = """
    SELECT country, luxury_label,
           avg(price_eur) AS avg_price, avg(price_per_m2) AS avg_price_m2, count(*) AS total_properties
    FROM fact_properties JOIN dim_city USING (city_id) JOIN dim_luxury_segment USING (luxury_segment_id)
    GROUP BY ALL
    ORDER BY avg_price DESC, country, luxury_label
"""

CITY_PRICES_STATEMENT = """
    WITH per_key AS (
        SELECT city_id, count(*) AS n, sum(price_eur) AS prices, sum(price_per_m2) AS unit_prices
        FROM fact_properties
        GROUP BY city_id
    )
    SELECT city, sum(prices) / sum(n) AS avg_price, sum(unit_prices) / sum(n) AS avg_price_m2,
           sum(n) AS total_properties
    FROM per_key JOIN dim_city USING (city_id)
    GROUP BY city
    ORDER BY avg_price DESC, city
"""

SOURCE_YEARS_STATEMENT = """
    SELECT source, year, luxury_label, count(*) AS total_properties, avg(price_eur) AS avg_price
    FROM real_estate
    GROUP BY ALL
    ORDER BY source, year, luxury_label
"""


def dim_places_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the city and neighborhood dimensions and return one row per neighborhood with its city."""
    with Workspace(spark, output_dir) as workspace:
        source_members = extract_members(
            tidy_text(load_table(spark, data_dir, "listings")), [CITY, NEIGHBORHOOD]
        )
        dimension_dfs = build_dimensions(source_members, workspace)
    joined_df = dimension_dfs[NEIGHBORHOOD].join(dimension_dfs[CITY], CITY.key)
    return joined_df.select(
        NEIGHBORHOOD.key, "neighborhood", CITY.key, *CITY.natural_key
    )


def dim_time_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build the time dimension from the distinct listing dates."""
    with Workspace(spark, output_dir, run_date) as workspace:
        source_members = extract_members(
            fill_missing_dates(load_table(spark, data_dir, "listings"), run_date),
            [TIME],
        )
        return build_dimensions(source_members, workspace)[TIME]


def star_schema_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Clean the listings, model them as six dimensions and a fact table, and return the facts."""
    with Workspace(spark, output_dir, run_date) as workspace:
        return build_star(
            run_cleaning(load_table(spark, data_dir, "listings"), workspace), workspace
        ).facts


def star_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table joined to all of its dimensions."""
    return Star.from_data_dir(spark, data_dir).wide_view()


def table_preview(
    spark: SparkSession, data_dir: str, table: str = FACT_TABLE, limit: int = 1000
) -> DataFrame:
    """Return the first ``limit`` rows of a warehouse table, ordered by primary key."""
    return Star.from_data_dir(spark, data_dir).preview(table, limit)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each warehouse table."""
    return Star.from_data_dir(spark, data_dir).row_counts()


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each declared key, not-null and string length constraint."""
    return constraints.count_violations(Star.from_data_dir(spark, data_dir)).replace(
        STORED_TABLE_NAMES, subset="table_name"
    )


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "standing_warehouse",
) -> DataFrame:
    """Fully refresh a catalog database from the stored star schema and return input and loaded row counts.

    The tables can also be queried by their unqualified names for the rest of the session.
    """
    with Workspace(spark, output_dir) as workspace:
        warehouse = Warehouse(spark, workspace.path("warehouse"), BASE_LAYOUT, database)
        counts = warehouse.refresh(Star.from_data_dir(spark, data_dir), workspace.audit)
    SqlExplorer(spark, warehouse.star()).offer(*BASE_LAYOUT)
    rows = [(table, *table_counts) for table, table_counts in counts.items()]
    return create_local_df(
        spark, rows, schema(table_name=TEXT, input_rows=LONG, loaded_rows=LONG)
    )


def dim_city_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the listings' cities into a copy of the city dimension, created on the first run."""
    path = Workspace(spark, output_dir).path("merged", CITY.table)
    if not has_success_marker(spark, path):
        store(Star.from_data_dir(spark, data_dir).table(CITY.table), path)
    return upsert_cities(tidy_text(load_table(spark, data_dir, "listings")), path)


def warehouse_append_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    delivery: str | None = None,
) -> DataFrame:
    """Clean the listings and append them to a copy of the stored star schema, created on the first run.

    ``delivery`` is the batch's idempotency key and defaults to the data directory path. Reusing it for
    different listings is rejected.
    """
    listings_df = load_table(spark, data_dir, "listings")
    with Workspace(spark, output_dir, run_date) as workspace:
        warehouse = Warehouse(spark, workspace.path("warehouse"), BASE_LAYOUT)
        clean_df, _ = run_concurrently(
            spark,
            lambda: run_cleaning(listings_df, workspace),
            lambda: warehouse.seed(Star.from_data_dir(spark, data_dir)),
        )
        return append_delivery(
            clean_df,
            warehouse,
            delivery or data_dir,
            workspace,
            as_delivered=listings_df,
        )


def warehouse_resegment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Relabel a copy of the segmented warehouse and return each fact with its new and previous labels."""
    original_star = Star.with_stored_segments(spark, data_dir)
    with Workspace(spark, output_dir) as workspace:
        warehouse = Warehouse(
            spark, workspace.path("segmented_warehouse"), database="segmented_warehouse"
        )
        warehouse.seed(original_star)
        resegment(warehouse, workspace.audit)
    previous_labels_df = original_star.wide(SEGMENT).selectExpr(
        FACT_KEY, "luxury_label AS previous_label"
    )
    comparison_df = (
        warehouse.star().wide(SEGMENT).join(previous_labels_df, FACT_KEY, "left")
    )
    return comparison_df.select(
        *warehouse.layout[FACT_TABLE].names, "luxury_label", "previous_label"
    )


def sql_explorer(
    spark: SparkSession, data_dir: str, statement: str = SOURCE_YEARS_STATEMENT
) -> DataFrame:
    """Run a query over the warehouse tables and ``real_estate``. Any other statement returns one ``error`` row."""
    result = SqlExplorer(spark, Star.from_data_dir(spark, data_dir)).ask(statement)
    return (
        result.rows
        if result.error is None
        else create_local_df(spark, [(result.error,)], schema(error=TEXT))
    )


def sql_country_segment(
    spark: SparkSession, data_dir: str, statement: str = SEGMENT_PRICES_STATEMENT
) -> DataFrame:
    """Run a query over the facts, cities and segments. Defaults to prices and volume by country and segment."""
    return SqlExplorer(spark, Star.from_data_dir(spark, data_dir)).query(statement)


def sql_city_summary(
    spark: SparkSession, data_dir: str, statement: str = CITY_PRICES_STATEMENT
) -> DataFrame:
    """Run a query over the facts and cities. Defaults to prices and volume by city name."""
    return SqlExplorer(spark, Star.from_data_dir(spark, data_dir)).query(statement)
