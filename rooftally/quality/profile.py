"""Data quality profiling for a single table. NaN and infinite values are treated as null throughout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rooftally.functions.hashing import fingerprint
from rooftally.functions.numbers import exact_percent
from rooftally.functions.text import is_blank
from rooftally.operators.distributions import (
    FIVE_NUMBER_QUANTILES,
    automatic_histograms,
    histogram_curves,
)
from rooftally.operators.missing import null_mask, nullify_non_finite
from rooftally.operators.numbering import add_row_numbers
from rooftally.operators.outliers import iqr_fences, is_outlier
from rooftally.operators.quantiles import column_quantiles
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.staging import create_local_df, temporary_stages
from rooftally.plans.workspace import Workspace
from rooftally.schemas import (
    CATEGORY_COLUMNS,
    DOUBLE,
    LISTING_KEY,
    LONG,
    SKEWED_MEASURES,
    MEASURES,
    NUMERIC_COLUMNS,
    ROW_NO,
    TEXT,
    schema,
)

# Analytical role labels, kept in Spanish to match existing reports, and their mapping to listing columns.
QUANTITATIVE = "Cuantitativa"
QUALITATIVE = "Cualitativa"
TEMPORAL = "Temporal"
COLUMN_ROLES = {
    **dict.fromkeys(MEASURES, QUANTITATIVE),
    **dict.fromkeys(CATEGORY_COLUMNS, QUALITATIVE),
    "scraping_date": TEMPORAL,
}


def compute_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and non-null ``value`` for the given string columns."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("n_rows")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts with each value's rank (``position``) within its column, most frequent first."""
    return add_row_numbers(
        compute_value_counts(df, columns),
        [F.desc("n_rows"), "value"],
        "position",
        ["column_name"],
    )


def build_column_profile(
    df: DataFrame, value_counts_df: DataFrame, roles: Mapping[str, str] = COLUMN_ROLES
) -> DataFrame:
    """Return each column's type, role, null and blank counts, plus the distinct count for qualitative columns.

    ``value_counts_df`` is the output of :func:`compute_value_counts` for the qualitative columns.
    """

    def build_column_stats(name: str, data_type: str) -> Column:
        blank_count = (
            F.count_if(is_blank(F.col(name)))
            if data_type == "string"
            else F.lit(None).cast("long")
        )
        metadata = F.lit(name), F.lit(data_type), F.lit(roles.get(name)).cast("string")
        return F.struct(
            *metadata, F.count("*"), F.count_if(F.isnull(name)), blank_count
        )

    profile_df = (
        nullify_non_finite(df)
        .agg(
            F.array(*(build_column_stats(*column) for column in df.dtypes)).alias(
                "lines"
            )
        )
        .select(F.inline("lines"))
        .toDF("column_name", "data_type", "role", "n_rows", "null_count", "blank_count")
    )
    return profile_df.join(
        value_counts_df.groupBy("column_name").count(), "column_name", "left"
    ).select(
        *profile_df.drop("blank_count").columns,
        exact_percent(F.col("null_count"), F.col("n_rows"))
        .cast("double")
        .alias("null_pct"),
        "blank_count",
        F.when(F.col("role") == QUALITATIVE, F.zeroifnull("count")).alias(
            "distinct_count"
        ),
    )


def duplicate_counts(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row with ``n_rows`` and the exact and key duplicate counts, excluding first occurrences."""
    hashes_df = nullify_non_finite(df).select(
        *fingerprint(key_columns, "key"), *fingerprint(df.columns, "row")
    )
    key_counts_df = (
        hashes_df.groupBy(*hashes_df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("key_high", "key_low")
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("variants"))
    )
    return key_counts_df.selectExpr(
        "coalesce(sum(rows), 0) AS n_rows",
        "coalesce(sum(rows - variants), 0) AS exact_duplicates",
        "coalesce(sum(rows - 1), 0) AS key_duplicates",
    )


def describe(
    df: DataFrame, columns: Sequence[str], summaries: Mapping[str, Row] | None = None
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    moments_df = nullify_non_finite(df).agg(
        *(F.array(F.avg(name), F.stddev_samp(name)).alias(name) for name in columns)
    )
    moments, quantiles = run_concurrently(
        df.sparkSession,
        moments_df.first,
        lambda: summaries or column_quantiles(df, columns, FIVE_NUMBER_QUANTILES),
    )
    rows = [
        (name, quantiles[name].n_values, *moments[name], *quantiles[name][1:])
        for name in columns
    ]
    stat_fields = dict.fromkeys(
        ("mean", "std", "min_value", "q1", "median", "q3", "max_value"), DOUBLE
    )
    return create_local_df(
        df.sparkSession, rows, schema(column_name=TEXT, n_values=LONG, **stat_fields)
    )


def outlier_report(
    df: DataFrame, columns: Sequence[str], summaries: Mapping[str, Row] | None = None
) -> DataFrame:
    """Compute the quartiles, IQR fences and outlier count of each numeric column."""
    summaries = summaries or column_quantiles(df, columns, {"q1": 0.25, "q3": 0.75})
    agg_exprs = []
    for name in columns:
        q1, q3 = (
            F.lit(quartile).cast("double")
            for quartile in (summaries[name].q1, summaries[name].q3)
        )
        agg_exprs.append(
            F.struct(
                F.lit(name),
                q1,
                q3,
                *iqr_fences(q1, q3),
                F.count_if(is_outlier(F.col(name), q1, q3)),
            )
        )
    report_df = (
        nullify_non_finite(df)
        .agg(F.array(*agg_exprs).alias("lines"))
        .select(F.inline("lines"))
    )
    return report_df.toDF(
        "column_name", "q1", "q3", "lower_fence", "upper_fence", "outliers"
    )


@temporary_stages()
def write_profile(listings: DataFrame, workspace: Workspace) -> dict[str, DataFrame]:
    """Write the full listings profile to ``profile/`` and return the stored tables by name."""
    df = listings.drop(ROW_NO)

    def write_numeric_tables() -> dict[str, DataFrame]:
        summaries = column_quantiles(df, NUMERIC_COLUMNS, FIVE_NUMBER_QUANTILES)
        builders = {
            "describe": lambda: describe(df, NUMERIC_COLUMNS, summaries),
            "outliers": lambda: outlier_report(df, SKEWED_MEASURES, summaries),
            "histograms": lambda: automatic_histograms(df, SKEWED_MEASURES, summaries),
            "densities": lambda: histogram_curves(df, SKEWED_MEASURES, summaries),
        }
        return workspace.store_all("profile", builders)

    def write_column_tables() -> dict[str, DataFrame]:
        counts_df = workspace.store(
            value_counts(df, CATEGORY_COLUMNS), "profile", "value_counts"
        )
        return {
            "value_counts": counts_df,
            "columns": workspace.store(
                build_column_profile(df, counts_df), "profile", "columns"
            ),
        }

    def write_row_tables() -> dict[str, DataFrame]:
        builders = {
            "duplicates": lambda: duplicate_counts(df, LISTING_KEY),
            "null_mask": lambda: null_mask(listings, ROW_NO),
        }
        return workspace.store_all("profile", builders)

    numeric_tables, column_tables, row_tables = run_concurrently(
        workspace.spark, write_numeric_tables, write_column_tables, write_row_tables
    )
    return numeric_tables | column_tables | row_tables
