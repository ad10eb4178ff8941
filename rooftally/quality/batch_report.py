"""Post-run batch reports: data quality per stage, audit steps and funnel, daily counts and pair plot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.analytics.cities import PAIR_PLOT_BINS
from rooftally.audit.reports import compute_phase_funnel
from rooftally.etl.clean import read_clean_listings, read_processed_price_index
from rooftally.etl.extract import read_raw_price_index, read_extracts
from rooftally.operators.distributions import joint_histograms
from rooftally.operators.stacking import union_all
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.staging import materialize, temporary_stages
from rooftally.plans.workspace import Workspace
from rooftally.quality.summary import write_quality_report
from rooftally.schemas import MEASURES, ROW_NO
from rooftally.sources.csv_files import write_csv


def write_batch_reports(workspace: Workspace, steps: DataFrame) -> DataFrame:
    """Write reports on a run's stored extracts, clean listings and price index, and on the given audit ``steps``.

    Overwrites the tables in the workspace's ``reports/`` and returns their metrics, excluding the pair plot, in
    long format with columns ``report``, ``label``, ``measure`` and ``value``.
    """
    clean_df = read_clean_listings(workspace)
    price_indexes = {
        "index_raw": read_raw_price_index(workspace),
        "index_clean": read_processed_price_index(workspace),
    }
    datasets = {
        name: df.drop(ROW_NO)
        for name, df in {
            **read_extracts(workspace),
            **price_indexes,
            "clean": clean_df,
        }.items()
    }
    listing_report_builders = {
        "daily_counts": lambda: clean_df.groupBy("scraping_date").agg(
            F.count("*").alias("num_properties")
        ),
        "pair_plot": lambda: joint_histograms(
            clean_df, MEASURES, ["city"], PAIR_PLOT_BINS
        ),
    }
    quality_df, funnel_df, listing_reports = run_concurrently(
        workspace.spark,
        lambda: write_quality_report(datasets, workspace),
        lambda: write_audit_reports(steps, workspace),
        lambda: workspace.store_all("reports", listing_report_builders),
    )
    reports = {
        "quality": quality_df,
        "funnel": funnel_df.drop("position"),
        "daily": listing_reports["daily_counts"],
    }
    return union_all(
        _unpivot_report(name, report_df) for name, report_df in reports.items()
    )


@temporary_stages()
def write_audit_reports(steps: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the audit steps as CSV and their funnel as Parquet under ``reports/``, and return the funnel."""
    steps = materialize(steps)
    write_csv(steps, workspace.path("reports", "audit_steps"))
    return workspace.store(compute_phase_funnel(steps), "reports", "audit_funnel")


def _unpivot_report(report_name: str, report_df: DataFrame) -> DataFrame:
    label_col, *measure_cols = report_df.columns
    unpivoted_df = report_df.unpivot(label_col, measure_cols, "measure", "value")
    return unpivoted_df.selectExpr(
        f"'{report_name}' AS report",
        f"string({label_col}) AS label",
        "measure",
        "double(value) AS value",
    )
