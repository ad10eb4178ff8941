"""Data quality summary report with one row per dataset and a total row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from rooftally.functions.hashing import fingerprint
from rooftally.functions.numbers import exact_percent
from rooftally.functions.text import is_blank
from rooftally.operators.missing import nullify_non_finite
from rooftally.operators.outliers import outlier_flags
from rooftally.plans.concurrency import run_concurrently_by_key
from rooftally.plans.staging import create_local_df, pin
from rooftally.plans.workspace import Workspace
from rooftally.schemas import LONG, TEXT, columns_of_type, schema
from rooftally.sources.csv_files import write_csv

# Label of the total row, matching existing reports.
TOTAL_ROW_LABEL = "TOTAL / MEDIA"

_COUNTS_SCHEMA = schema(
    dataset=TEXT,
    n_columns=LONG,
    n_rows=LONG,
    nulls=LONG,
    blanks=LONG,
    outliers=LONG,
    distinct_rows=LONG,
)


def compute_quality_metrics(df: DataFrame) -> Row:
    """Return a table's ``n_rows``, its null, blank and outlier value counts, and its ``distinct_rows``."""
    normalized_df = nullify_non_finite(
        df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    )
    flags_by_metric = {
        "nulls": [F.isnull(name) for name in normalized_df.columns],
        "blanks": [
            is_blank(F.col(name))
            for name in columns_of_type(normalized_df.schema, StringType)
        ],
        "outliers": outlier_flags(
            normalized_df, columns_of_type(normalized_df.schema, NumericType)
        ).values(),
    }
    count_exprs = [
        _count_true(flags).alias(name) for name, flags in flags_by_metric.items()
    ]
    row_metrics_df = normalized_df.select(
        *fingerprint(normalized_df.columns, "row"), *count_exprs
    )
    distinct_df = row_metrics_df.groupBy(*row_metrics_df.columns).agg(
        F.count("*").alias("copies")
    )
    return distinct_df.selectExpr(
        "coalesce(sum(copies), 0) AS n_rows",
        *(f"coalesce(sum(copies * {name}), 0) AS {name}" for name in flags_by_metric),
        "count(*) AS distinct_rows",
    ).first()


def quality_report(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the size, null and blank percentages, and duplicate and outlier counts of each named dataset.

    The total row sums the row, duplicate and outlier counts, and takes the unweighted mean of the column
    counts and the rounded percentages.
    """
    if not datasets:
        raise ValueError("a quality report needs at least one dataset")
    spark = next(iter(datasets.values())).sparkSession
    metrics = run_concurrently_by_key(
        spark, datasets, lambda name: compute_quality_metrics(datasets[name])
    )
    counts_df = create_local_df(
        spark,
        [(name, len(datasets[name].columns), *metrics[name]) for name in datasets],
        _COUNTS_SCHEMA,
    )

    n_cells = F.col("n_rows") * F.col("n_columns")
    summary_df = counts_df.select(
        "dataset",
        "n_rows",
        F.col("n_columns").cast("decimal(9,2)"),
        exact_percent(F.col("nulls"), n_cells).cast("decimal(9,2)").alias("null_pct"),
        exact_percent(F.col("blanks"), n_cells).cast("decimal(9,2)").alias("blank_pct"),
        (F.col("n_rows") - F.col("distinct_rows")).alias("duplicates"),
        "outliers",
    )
    avg_columns = ("n_columns", "null_pct", "blank_pct")
    sum_columns = ("n_rows", "duplicates", "outliers")
    total_df = summary_df.agg(
        F.lit(TOTAL_ROW_LABEL).alias("dataset"),
        *(F.bround(F.sum(name) / F.count("*"), 2).alias(name) for name in avg_columns),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    return pin(
        summary_df.unionByName(total_df).withColumns(
            {name: F.col(name).cast("double") for name in avg_columns}
        )
    )


def write_quality_report(
    datasets: Mapping[str, DataFrame], workspace: Workspace
) -> DataFrame:
    """Write the report as a single CSV file to ``reports/quality`` and return it."""
    report_df = quality_report(datasets)
    write_csv(report_df.coalesce(1), workspace.path("reports", "quality"))
    return report_df


def _count_true(flags: Iterable[Column]) -> Column:
    return sum((F.when(flag, 1).otherwise(0) for flag in flags), F.lit(0))
