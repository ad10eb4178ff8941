"""Extraction stage: map the three source feeds to the canonical listings schema, one row per record."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.audit.log import Phase
from rooftally.domain import (
    GBP_TO_EUR,
    NETHERLANDS,
    NOT_AVAILABLE,
    SPAIN,
    UNITED_KINGDOM,
    UNKNOWN_FLOOR,
    UNKNOWN_PLACE,
    Feed,
)
from rooftally.functions.dates import parse_date
from rooftally.functions.listings import property_category, parse_province, typical_size
from rooftally.functions.numbers import (
    convert_currency,
    parse_amount,
    parse_number,
    unit_price,
)
from rooftally.functions.text import marker_to_null, title_case
from rooftally.operators.missing import nullify_missing_markers
from rooftally.operators.numbering import number_by_key
from rooftally.operators.stacking import union_with_order_key
from rooftally.plans.concurrency import run_concurrently_by_key, run_concurrently
from rooftally.plans.staging import (
    observe_metrics,
    repartition_if_underutilized,
    store,
    temporary_stages,
)
from rooftally.plans.storage import read_text_file, write_text_file
from rooftally.plans.workspace import Workspace
from rooftally.schemas import LISTINGS, PRICE_INDEX, ROW_NO
from rooftally.sources.csv_files import read_csv, write_csv
from rooftally.sources.feeds import (
    RawFeeds,
    read_british_register,
    read_dutch_ads,
    read_price_index,
    read_spanish_ads,
)

FEED_NAMES = ("spain", "uk", "netherlands")
SPANISH_NUMERIC_COLUMNS = ("price", "m2_real", "room_num", "bath_num", "floor")
SPANISH_DATE_COLUMNS = ("obtention_date",)

_EXTRACTS_DIR = "extracts"
# Sidecar file with an extract's min and max row number, collected during the write.
_ROW_SPAN_FILE = "_row_span.json"


def coerce_types(
    raw_df: DataFrame, numeric_columns: Sequence[str], date_columns: Sequence[str]
) -> DataFrame:
    """Parse string columns as numbers and dates, counting the parse failures per row in ``unreadable``."""
    parsers = {
        **dict.fromkeys(numeric_columns, parse_number),
        **dict.fromkeys(date_columns, parse_date),
    }
    non_missing_count = sum(
        marker_to_null(name).isNotNull().cast("int") for name in parsers
    )
    typed_df = raw_df.withColumns(
        {
            "unreadable": non_missing_count,
            **{name: parse(F.col(name)) for name, parse in parsers.items()},
        }
    )
    parsed_count = sum(F.col(name).isNotNull().cast("int") for name in parsers)
    return typed_df.withColumn("unreadable", F.col("unreadable") - parsed_count)


def normalize_spain(ads: DataFrame, run_date: date) -> DataFrame:
    """Map Spanish ads to listings. A missing city falls back to the province in the source file name."""
    return _map_to_listings(
        nullify_missing_markers(ads),
        SPAIN,
        record_id=F.col("house_id"),
        city=F.coalesce("loc_city", parse_province(F.col("source_file"))),
        neighborhood=_coalesce_place("loc_neigh", "loc_district", "loc_zone"),
        property_type=property_category(F.col("house_type")),
        price_eur=parse_number(F.col("price")),
        area_m2=parse_number(F.col("m2_real")),
        bedrooms=parse_number(F.col("room_num")),
        bathrooms=parse_number(F.col("bath_num")),
        floor=parse_number(F.col("floor")),
        scraping_date=parse_date(F.col("obtention_date"), run_date),
    )


def normalize_uk(
    register: DataFrame,
    run_date: date,
    gbp_to_eur: float = GBP_TO_EUR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map UK register records to listings, converting prices to euros and imputing sizes by category.

    Also supports streaming DataFrames. Extra columns named in ``keep`` are passed through.
    """
    return _map_to_listings(
        nullify_missing_markers(register).withColumn(
            "property_type", property_category(F.col("property_type"))
        ),
        UNITED_KINGDOM,
        record_id=F.col("transaction_id"),
        keep=keep,
        city=title_case(_coalesce_place("town_city", "district")),
        neighborhood=title_case(_coalesce_place("district", "county")),
        price_eur=convert_currency(parse_number(F.col("price_gbp")), gbp_to_eur),
        floor=F.lit(UNKNOWN_FLOOR),
        scraping_date=parse_date(F.col("transfer_date"), run_date),
        **typical_size(F.col("property_type")),
    )


def normalize_netherlands(ads: DataFrame, run_date: date) -> DataFrame:
    """Map Dutch ads to listings. The feed has no id or date, so the row position and run date are used."""
    return _map_to_listings(
        nullify_missing_markers(number_by_key(ads, ROW_NO, "position", start=0)),
        NETHERLANDS,
        record_id=F.col("position").cast("string"),
        city=_coalesce_place("city"),
        neighborhood=_coalesce_place("city"),
        property_type=property_category(F.col("house_type")),
        price_eur=parse_amount(F.col("price")),
        area_m2=parse_number(F.col("living_space_m2")),
        bedrooms=parse_number(F.col("rooms")),
        bathrooms=parse_number(F.col("toilet")),
        floor=parse_number(F.col("floors")),
        scraping_date=F.lit(run_date),
    )


def normalize_feed(
    spark: SparkSession, feeds: RawFeeds, name: str, run_date: date
) -> DataFrame:
    """Read one of the :data:`FEED_NAMES` from a table or CSV and map it to listings."""
    read, normalize = {
        "spain": (read_spanish_ads, normalize_spain),
        "uk": (partial(read_british_register, sample=feeds.uk_sample), normalize_uk),
        "netherlands": (read_dutch_ads, normalize_netherlands),
    }[name]
    return normalize(
        repartition_if_underutilized(read(spark, getattr(feeds, name)), ROW_NO),
        run_date,
    )


def normalize_feeds(
    spark: SparkSession, feeds: RawFeeds, run_date: date
) -> dict[str, DataFrame]:
    """Read all three feeds and return their listings keyed by feed name, in union order."""
    return run_concurrently_by_key(
        spark, FEED_NAMES, lambda name: normalize_feed(spark, feeds, name, run_date)
    )


@temporary_stages()
def extract_feed(feeds: RawFeeds, name: str, workspace: Workspace) -> DataFrame:
    """Normalise one feed, write its listings and return the stored table."""
    return save_extract(
        normalize_feed(workspace.spark, feeds, name, workspace.run_date),
        name,
        workspace,
    )


def run_extraction(feeds: RawFeeds, workspace: Workspace) -> None:
    """Extract and write all three feeds and the price index concurrently."""
    run_concurrently(
        workspace.spark,
        *(partial(extract_feed, feeds, name, workspace) for name in FEED_NAMES),
        lambda: save_raw_price_index(
            read_price_index(workspace.spark, feeds.price_index), workspace
        ),
    )


def read_extracts(workspace: Workspace) -> dict[str, DataFrame]:
    """Read the listings written by :func:`run_extraction`, keyed by feed name."""
    return {
        name: workspace.spark.read.schema(LISTINGS).parquet(
            workspace.path(_EXTRACTS_DIR, name)
        )
        for name in FEED_NAMES
    }


def union_extracts(workspace: Workspace) -> DataFrame:
    """Union all stored extracts, reassigning ``row_no`` to order rows by feed and then by input order."""
    row_ranges = [
        json.loads(
            read_text_file(
                workspace.spark, workspace.path(_EXTRACTS_DIR, name, _ROW_SPAN_FILE)
            )
        )
        for name in FEED_NAMES
    ]
    combined_df = union_with_order_key(
        list(read_extracts(workspace).values()), ROW_NO, "_order", row_ranges
    )
    return combined_df.withColumn(ROW_NO, F.col("_order")).drop("_order")


def union_with_position(
    extracts: Sequence[DataFrame], workspace: Workspace
) -> DataFrame:
    """Union the extracts and add a consecutive ``position`` column, preserving each row's original ``row_no``."""
    combined_df = union_with_order_key(extracts, ROW_NO, "_order")
    row_count = combined_df.count()
    workspace.audit.record(
        Phase.MERGE,
        "listings",
        row_count,
        row_count,
        f"Stacked {len(extracts)} extracts",
    )
    return number_by_key(combined_df, "_order", "position").select(
        "position", *combined_df.drop("_order").columns
    )


def save_extract(listings: DataFrame, name: str, workspace: Workspace) -> DataFrame:
    """Write one feed's listings to ``extracts/<name>``, export them as gzipped CSV to ``raw/<name>`` and log the step.

    Returns the typed table, which downstream steps read. A CSV round trip would turn a town named 'None' into null.
    """
    observed_df, observation = observe_metrics(
        listings, low=F.zeroifnull(F.min(ROW_NO)), high=F.zeroifnull(F.max(ROW_NO))
    )
    stored_df = store(observed_df, workspace.path(_EXTRACTS_DIR, name))
    write_text_file(
        workspace.spark,
        workspace.path(_EXTRACTS_DIR, name, _ROW_SPAN_FILE),
        str([observation.get["low"], observation.get["high"]]),
    )
    row_count = write_csv(stored_df, workspace.path("raw", name), compact=True)
    workspace.audit.record(
        Phase.EXTRACT,
        name,
        row_count,
        row_count,
        "Mapped the feed to canonical listings",
    )
    return stored_df


def save_raw_price_index(price_index: DataFrame, workspace: Workspace) -> None:
    """Write the house price index as CSV to ``raw/price_index`` and log the step."""
    row_count = write_csv(
        price_index.select(*PRICE_INDEX.names), workspace.path("raw", "price_index")
    )
    workspace.audit.record(
        Phase.EXTRACT,
        "price_index",
        row_count,
        row_count,
        "Stored the index as delivered",
    )


def read_raw_price_index(workspace: Workspace) -> DataFrame:
    """Read the price index written by :func:`save_raw_price_index`."""
    return read_csv(workspace.spark, workspace.path("raw", "price_index"), PRICE_INDEX)


def _coalesce_place(*columns: str) -> Column:
    return F.coalesce(*columns, F.lit(UNKNOWN_PLACE))


def _map_to_listings(
    df: DataFrame,
    feed: Feed,
    record_id: Column,
    keep: Sequence[str] = (),
    **column_mapping: Column,
) -> DataFrame:
    """Apply a feed's column mapping and add the derived columns common to all feeds."""
    common_columns = {
        "property_id": F.concat(F.lit(feed.id_prefix), record_id),
        "source": F.lit(feed.source),
        "country": F.lit(feed.country),
        "listing_url": F.lit(NOT_AVAILABLE),
    }
    return (
        df.withColumns(common_columns | column_mapping)
        .withColumn("price_per_m2", unit_price(F.col("price_eur"), F.col("area_m2")))
        .select(*LISTINGS.names, *keep)
    )
