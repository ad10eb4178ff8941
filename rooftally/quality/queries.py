"""Named data quality profiling queries over a data directory.

Queries that write output do so under ``output_dir``, or to scratch storage if it is not set.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rooftally.audit.reports import flatten_logs
from rooftally.etl.clean import run_cleaning
from rooftally.etl.extract import run_extraction
from rooftally.etl.job import clean_extracts
from rooftally.operators import missing
from rooftally.operators.distributions import automatic_histograms, histogram_curves
from rooftally.plans.workspace import DEFAULT_RUN_DATE, Workspace
from rooftally.quality import profile
from rooftally.quality.batch_report import write_batch_reports
from rooftally.quality.summary import write_quality_report
from rooftally.schemas import (
    CATEGORY_COLUMNS,
    LISTING_KEY,
    SKEWED_MEASURES,
    NUMERIC_COLUMNS,
    ROW_NO,
)
from rooftally.sources.feeds import RawFeeds
from rooftally.sources.tables import load_table

STORED_DATASETS = ("es_houses", "uk_transfers", "nl_houses", "price_index", "listings")


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate listings and duplicate listing keys."""
    return profile.duplicate_counts(
        load_table(spark, data_dir, "listings").drop(ROW_NO), LISTING_KEY
    )


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric listing column."""
    return profile.describe(load_table(spark, data_dir, "listings"), NUMERIC_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency table of each categorical listing column."""
    return profile.value_counts(
        load_table(spark, data_dir, "listings"), CATEGORY_COLUMNS
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences and outlier counts for listing price, area and unit price."""
    return profile.outlier_report(
        load_table(spark, data_dir, "listings"), SKEWED_MEASURES
    )


def null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a boolean mask of missing values for each listing row and column."""
    return missing.null_mask(load_table(spark, data_dir, "listings"), ROW_NO)


def histogram_auto_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of listing price, area and unit price, deriving the number of bins from the data."""
    return automatic_histograms(
        load_table(spark, data_dir, "listings"), SKEWED_MEASURES
    )


def profile_density(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the density curves that overlay the price, area and unit price histograms."""
    curves_df = histogram_curves(
        load_table(spark, data_dir, "listings"), SKEWED_MEASURES
    )
    return Workspace(spark, output_dir).store(curves_df, "profile", "densities")


def profile_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full listings profile and return the column profile table."""
    return profile.write_profile(
        load_table(spark, data_dir, "listings"), Workspace(spark, output_dir)
    )["columns"]


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report data quality metrics for the raw feeds and for the listings before and after cleaning."""
    with Workspace(spark, output_dir, run_date) as workspace:
        datasets = {name: load_table(spark, data_dir, name) for name in STORED_DATASETS}
        datasets["clean_listings"] = run_cleaning(datasets["listings"], workspace)
        return write_quality_report(
            {name: df.drop(ROW_NO) for name, df in datasets.items()}, workspace
        )


def batch_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Extract and clean the feeds, then write all reports for that run and the collected audit logs."""
    with Workspace(spark, output_dir, run_date) as workspace:
        run_extraction(RawFeeds.in_data_dir(data_dir), workspace)
        clean_extracts(workspace)
    return write_batch_reports(
        workspace, flatten_logs(load_table(spark, data_dir, "audit_logs"))
    )
