"""Named queries that report on the audit logs collected in a data directory.

Queries that write output use ``output_dir``, or scratch storage if it is not set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftally.audit import reports
from rooftally.plans.workspace import Workspace
from rooftally.sources.csv_files import write_csv
from rooftally.sources.tables import load_table


def audit_log_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON logs into one table of steps and export it as CSV."""
    steps = _steps(spark, data_dir)
    write_csv(steps, Workspace(spark, output_dir).path("reports", "audit_steps"))
    return steps


def audit_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the output row counts per phase across all logged runs and write the result."""
    return Workspace(spark, output_dir).store(
        reports.compute_phase_funnel(_steps(spark, data_dir)), "reports", "audit_funnel"
    )


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the logs into runs and report each run's completion status and row count mismatches."""
    return reports.summarize_runs(_steps(spark, data_dir))


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flatten_logs(load_table(spark, data_dir, "audit_logs"))
