"""Named extraction and cleaning queries over a data directory.

Queries that write output do so under ``output_dir``, or in temporary storage if it is not set. Where a query
accepts a ``path``, the table or CSV files at that path override the default table in the data directory.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.etl import clean, extract, repeats, validate
from rooftally.etl.job import run_etl
from rooftally.functions.listings import property_category
from rooftally.functions.numbers import parse_amount
from rooftally.operators.dedup import drop_exact_duplicates
from rooftally.operators.missing import (
    fill_with_medians,
    nullify_missing_markers,
    nullify_non_finite,
)
from rooftally.operators.outliers import trim_upper_quantile
from rooftally.operators.sampling import DEFAULT_SEED, sample_fixed_size
from rooftally.operators.segments import (
    THRESHOLD_COLUMN,
    label_luxury,
    luxury_thresholds,
)
from rooftally.operators.stacking import union_all
from rooftally.plans.workspace import DEFAULT_RUN_DATE, Workspace
from rooftally.schemas import (
    CATEGORY_COLUMNS,
    LISTING_KEY,
    MEASURES,
    NUMERIC_COLUMNS,
    ROW_NO,
    TEXT_COLUMNS,
)
from rooftally.sources.feeds import RawFeeds, read_listings
from rooftally.sources.tables import load_table
from rooftally.warehouse.layout import FACT_KEY
from rooftally.warehouse.star import Star

_RAW_TYPE_COLUMNS = {
    "es_houses": "house_type",
    "uk_transfers": "property_type",
    "nl_houses": "house_type",
}


def extract_spain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    path: str | None = None,
) -> DataFrame:
    """Normalize the Spanish ads to the canonical listing schema and export them as CSV."""
    return _run_feed_extract(
        "spain", Workspace(spark, output_dir, run_date), data_dir, path
    )


def extract_uk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    path: str | None = None,
) -> DataFrame:
    """Normalize the full UK register to the canonical listing schema, priced in euros, and export it as CSV."""
    return _run_feed_extract(
        "uk", Workspace(spark, output_dir, run_date), data_dir, path
    )


def extract_netherlands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    path: str | None = None,
) -> DataFrame:
    """Normalize the Dutch ads to the canonical listing schema, numbered in input order, and export them as CSV."""
    return _run_feed_extract(
        "netherlands", Workspace(spark, output_dir, run_date), data_dir, path
    )


def price_index_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the house price index into the raw and processed layers."""
    with Workspace(spark, output_dir) as workspace:
        extract.save_raw_price_index(
            load_table(spark, data_dir, "price_index"), workspace
        )
        processed_df = clean.write_price_index(
            extract.read_raw_price_index(workspace), workspace
        )
        clean.log_price_index(workspace)
    return processed_df


def union_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Union the listings from all three feeds and assign contiguous row numbers."""
    extracts = extract.normalize_feeds(spark, RawFeeds.in_data_dir(data_dir), run_date)
    with Workspace(spark, output_dir, run_date) as workspace:
        return extract.union_with_position(list(extracts.values()), workspace)


def classify_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapped category and row count for each raw property type in each source table."""
    raw_types_df = union_all(
        load_table(spark, data_dir, table).select(
            F.lit(table).alias("origin"), F.col(column).alias("raw_type")
        )
        for table, column in _RAW_TYPE_COLUMNS.items()
    )
    category = property_category(F.col("raw_type")).alias("property_type")
    return raw_types_df.groupBy("origin", "raw_type").agg(
        category, F.count("*").alias("n_rows")
    )


def coerce_raw_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric and date columns of the Spanish ads, counting parse failures per row."""
    raw_df = load_table(spark, data_dir, "es_houses").select(
        ROW_NO, *extract.SPANISH_NUMERIC_COLUMNS, *extract.SPANISH_DATE_COLUMNS
    )
    return extract.coerce_types(
        raw_df, extract.SPANISH_NUMERIC_COLUMNS, extract.SPANISH_DATE_COLUMNS
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Dutch ad's free-text price alongside the parsed amount."""
    ads_df = nullify_missing_markers(
        load_table(spark, data_dir, "nl_houses").select(ROW_NO, "price")
    )
    return ads_df.withColumn("price_eur", parse_amount(F.col("price")))


def sample_exact_n(
    spark: SparkSession, data_dir: str, size: int = 50_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible, fixed-size uniform sample of UK register records."""
    return sample_fixed_size(
        load_table(spark, data_dir, "uk_transfers"), size, ROW_NO, seed
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace, fill missing values and apply title case in the listings' text columns."""
    return clean.tidy_text(
        load_table(spark, data_dir, "listings").select(ROW_NO, *TEXT_COLUMNS)
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate listings, counting the copies of each."""
    return drop_exact_duplicates(_load_listings(spark, data_dir), ROW_NO)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by source and property ID, keeping the first and counting the dropped rows."""
    trimmed_df = clean.strip_text(_load_listings(spark, data_dir), LISTING_KEY).drop(
        "blanks_fixed"
    )
    return clean.deduplicate_listings(trimmed_df, dropped=F.count("*") - 1)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with the exact column median, counting the imputed values per listing."""
    null_count = F.expr(
        " + ".join(f"CAST({name} IS NULL AS INT)" for name in NUMERIC_COLUMNS)
    )
    measures_df = _load_listings(spark, data_dir).select(
        ROW_NO, *NUMERIC_COLUMNS, null_count.alias("imputed")
    )
    return fill_with_medians(measures_df, NUMERIC_COLUMNS)


def validate_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate listings against the range and source rules, and quarantine invalid rows."""
    with Workspace(spark, output_dir) as workspace:
        validated_df = validate.quarantine_invalid(
            load_table(spark, data_dir, "listings"), workspace
        )
    return validated_df.select(ROW_NO, "accepted", "failed_checks")


def luxury_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listing as luxury or standard, using its country's 90th price percentile as the threshold."""
    prices_df = nullify_non_finite(
        load_table(spark, data_dir, "listings").select(ROW_NO, "country", "price_eur")
    )
    return label_luxury(prices_df, luxury_thresholds(prices_df))


def pseudonymize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic pseudonym for each listing, derived from its source and property ID."""
    pseudonymized_df = clean.pseudonymize(load_table(spark, data_dir, "listings"))
    return pseudonymized_df.select(
        ROW_NO, "source", F.col("property_id").alias("pseudonym")
    )


def trim_upper_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep listings at or below the 99th percentile of price, unit price and area."""
    measure_columns = "price_eur", "price_per_m2", "area_m2"
    return trim_upper_quantile(
        _load_listings(spark, data_dir).select(ROW_NO, *measure_columns),
        measure_columns,
    )


def clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    path: str | None = None,
) -> DataFrame:
    """Run the full cleaning job on the staged listings."""
    listings_df = (
        read_listings(spark, path) if path else load_table(spark, data_dir, "listings")
    )
    with Workspace(spark, output_dir, run_date) as workspace:
        return clean.run_cleaning(listings_df, workspace)


def clean_step_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run the cleaning job and return its audit log entries."""
    with Workspace(spark, output_dir, run_date) as workspace:
        clean.run_cleaning(load_table(spark, data_dir, "listings"), workspace)
    audit_df = workspace.audit.read_this_run()
    return audit_df.select(
        "step_no",
        "phase",
        "input_rows",
        "output_rows",
        "discarded_rows",
        "flagged_values",
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price validity periods from the repeated observations of each listing."""
    return repeats.build_price_history(load_table(spark, data_dir, "listings"))


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings that likely refer to the same home, allowing for new IDs and small price changes."""
    return repeats.cluster_duplicate_listings(load_table(spark, data_dir, "listings"))


def etl_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run the batch job on the raw feeds and return the denormalized fact table."""
    return denormalize_facts(
        run_etl(RawFeeds.in_data_dir(data_dir), Workspace(spark, output_dir, run_date))
    )


def denormalize_facts(star: Star) -> DataFrame:
    """Return the facts loaded by the batch job, with dimension attributes in place of foreign keys."""
    return star.wide(*star.dimensions).select(
        FACT_KEY,
        "source_record_id",
        *CATEGORY_COLUMNS,
        "scraping_date",
        "luxury_label",
        *MEASURES,
        THRESHOLD_COLUMN,
    )


def _run_feed_extract(
    name: str, workspace: Workspace, data_dir: str, path: str | None
) -> DataFrame:
    feeds = RawFeeds.in_data_dir(data_dir)
    with workspace:
        return extract.extract_feed(
            replace(feeds, **{name: path}) if path else feeds, name, workspace
        )


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_non_finite(load_table(spark, data_dir, "listings"))
