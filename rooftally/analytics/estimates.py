"""Sketch-based approximate aggregations that trade exact results for a single scan with a known error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.domain import LUXURY_QUANTILE
from rooftally.functions.numbers import finite
from rooftally.operators.quantiles import QUARTILES
from rooftally.plans.staging import create_local_df, lookup_join, pin
from rooftally.schemas import LONG, TEXT, schema

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_COUNTS_SCHEMA = schema(column_name=TEXT, period=TEXT, n_values=LONG)


def estimate_luxury_thresholds(
    listings: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate each country's luxury threshold within ``rank_error``, with the exact count of prices at or above it.

    Quantile sketches depend on merge order, so the thresholds are materialized before they are used for counting.
    """
    valid_listings = listings.filter(
        F.col("country").isNotNull() & (finite(F.col("price_eur")) > 0)
    )
    approx_threshold = F.percentile_approx(
        "price_eur", LUXURY_QUANTILE, round(1 / rank_error)
    )
    thresholds = pin(
        valid_listings.groupBy("country").agg(approx_threshold.alias("threshold"))
    )
    return (
        lookup_join(valid_listings, thresholds, ["country"])
        .groupBy("country")
        .agg(
            F.count("*").alias("n_values"),
            F.first("threshold").alias("threshold"),
            F.count_if(F.col("price_eur") >= F.col("threshold")).alias(
                "luxury_properties"
            ),
        )
    )


def estimate_quartiles(
    df: DataFrame, value_col: str, group_cols: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Estimate the quartiles of each group's positive values within ``rank_error``, with their exact count, min and max."""
    group_stats = (
        df.filter(finite(F.col(value_col)) > 0)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_values"),
            F.min(value_col).alias("min_value"),
            F.percentile_approx(
                value_col, list(QUARTILES.values()), round(1 / rank_error)
            ).alias("quartiles"),
            F.max(value_col).alias("max_value"),
        )
    )
    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return group_stats.selectExpr(
        *group_cols, "n_values", "min_value", *quartile_exprs, "max_value"
    )


def estimate_cardinalities(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, per year and overall (``period`` 'all').

    The overall sketch is the union of the yearly sketches, so the input is scanned only once. Values are hashed
    first because the HyperLogLog sketch ignores empty strings.
    """
    sketch_exprs = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS n_values, "
        f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {_SKETCH_BITS}) AS sketch)"
        for name in columns
    )
    yearly_sketches = listings.groupBy(F.year("scraping_date").alias("year")).agg(
        F.expr(f"array({sketch_exprs}) AS sketches")
    )
    zero_count_rows = [(name, "all", 0) for name in columns]
    return (
        yearly_sketches.selectExpr(
            "array_compact(array('all', string(year))) AS periods", "inline(sketches)"
        )
        .withColumn("period", F.explode("periods"))
        .unionByName(
            create_local_df(listings.sparkSession, zero_count_rows, _COUNTS_SCHEMA),
            allowMissingColumns=True,
        )
        .groupBy("column_name", "period")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
        )
    )
