"""Pre-aggregated counts and sums that can be rolled up into counts and averages at any coarser grain.

A job that builds several reports aggregates the fact table once, by all the keys it needs, and derives each
report from those totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.numbers import round_mean
from rooftally.plans.staging import lookup_join, pin

COUNT_COLUMN = "total_properties"
AVG_MEASURES = {
    "avg_price": "price_eur",
    "avg_price_m2": "price_per_m2",
    "avg_area": "area_m2",
}


def aggregate_totals(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Group the facts by ``keys`` and compute the row count and the sum of each measure."""
    sums = [
        F.expr(f"sum({measure}) AS sum_{measure}") for measure in AVG_MEASURES.values()
    ]
    return facts.groupBy(*keys).agg(F.expr(f"count(*) AS {COUNT_COLUMN}"), *sums)


def build_stat_columns(*stat_names: str, rounded: bool = False) -> list[Column]:
    """Build aggregates over totals for ``total_properties`` or any of :data:`AVG_MEASURES`, optionally rounded to cents."""

    def build_stat(stat_name: str) -> Column:
        if stat_name == COUNT_COLUMN:
            return F.expr(f"coalesce(sum({COUNT_COLUMN}), 0)")
        mean = F.expr(f"sum(sum_{AVG_MEASURES[stat_name]}) / sum({COUNT_COLUMN})")
        return round_mean(mean) if rounded else mean

    return [build_stat(stat_name).alias(stat_name) for stat_name in stat_names]


def summarize(
    totals: DataFrame, keys: Sequence[str], *stat_names: str, rounded: bool = False
) -> DataFrame:
    """Compute the named statistics grouped by ``keys``, keeping groups with null keys."""
    return totals.groupBy(*keys).agg(*build_stat_columns(*stat_names, rounded=rounded))


def rank_by_stat(
    totals: DataFrame, keys: Sequence[str], stat_name: str, top: int | None = None
) -> DataFrame:
    """Return up to ``top`` groups with non-null keys, sorted by one statistic descending, then by key ascending."""
    ranked = summarize(totals.dropna(subset=list(keys)), keys, stat_name).orderBy(
        F.desc(stat_name), *keys
    )
    return ranked if top is None else ranked.limit(top)


def with_share(group_counts: DataFrame, partition_col: str) -> DataFrame:
    """Add ``share_pct``: each group's count as a percentage of the total for its ``partition_col`` value."""
    partition_totals = pin(
        group_counts.groupBy(partition_col).agg(F.sum(COUNT_COLUMN).alias("_whole"))
    )
    return (
        lookup_join(group_counts, partition_totals, [partition_col])
        .withColumn("share_pct", F.expr(f"100D * {COUNT_COLUMN} / _whole"))
        .drop("_whole")
    )
