"""Consecutive row numbering and ranking without a single-partition sort.

Rows are range-partitioned. Each partition is numbered independently and offset by the total of the
preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.plans.concurrency import run_concurrently_by_key
from rooftally.plans.staging import (
    broadcast_if_small,
    create_local_df,
    lookup_join,
    materialize,
    pin,
)
from rooftally.schemas import LONG, schema

SortOrder = Sequence[Column | str]

# Keys that differ only in this many low bits share a block, so a block has at most 16,384 rows.
_BLOCK_BITS = 14


def running_total(
    df: DataFrame,
    order_by: SortOrder,
    weight: Column,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the sum of ``weight`` over the group's preceding rows. ``order_by`` must have no ties."""
    pinned = pin(df)
    if not pinned.isLocal():
        return range_partitioned_running_total(pinned, order_by, weight, output_col, by)
    coalesced = pinned.withColumn("_range", F.lit(0)).coalesce(1)
    return coalesced.withColumn(
        output_col, _exclusive_running_sum(weight, [*by, "_range"], order_by)
    ).drop("_range")


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers within each group. ``order_by`` must have no ties."""
    return running_total(df, order_by, F.lit(1), output_col, by).withColumn(
        output_col, F.col(output_col) + 1
    )


def rank_descending(
    df: DataFrame, value_col: str, rankings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add descending ranks of ``value_col``, with gaps after ties. ``rankings`` maps output columns to group keys."""
    df = pin(df)

    def rank_distinct_values(output_col: str) -> DataFrame:
        by = rankings[output_col]
        value_counts = df.groupBy(*by, value_col).agg(F.count("*").alias("_ties"))
        cumulative_counts = running_total(
            value_counts, [F.desc(value_col)], F.col("_ties"), "_higher", by
        )
        return pin(
            cumulative_counts.select(
                *by, value_col, (F.col("_higher") + 1).alias(output_col)
            )
        )

    ranked = df
    for output_col, ranks in run_concurrently_by_key(
        df.sparkSession, rankings, rank_distinct_values
    ).items():
        ranked = lookup_join(ranked, ranks, [*rankings[output_col], value_col])
    return ranked


def number_by_key(
    df: DataFrame,
    key: str,
    output_col: str,
    start: int = 1,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Number rows consecutively from ``start``, ordered by a unique integer ``key`` that may have gaps.

    The key's high bits define the ranges, so the rows are shuffled once and never sampled or materialised.
    Counting the rows per range takes an extra scan of the keys. If ``df`` is expensive to compute, pass a
    cheaper DataFrame with exactly the same keys as ``same_keys``.
    """
    block = F.shiftright(F.col(key).cast("long"), _BLOCK_BITS).alias("_block")
    offsets = _compute_block_offsets(
        (df if same_keys is None else same_keys)
        .groupBy(block)
        .agg(F.count("*").alias("_size"))
    )
    block_row_number = F.row_number().over(Window.partitionBy("_block").orderBy(key))
    return (
        df.select("*", block)
        .join(broadcast_if_small(offsets), "_block", "left")
        .withColumn(output_col, F.col("_block_start") + block_row_number + (start - 1))
        .drop("_block", "_block_start")
    )


def _compute_block_offsets(sizes: DataFrame) -> DataFrame:
    sizes = pin(sizes)
    if not sizes.isLocal():
        return materialize(
            range_partitioned_running_total(
                sizes, ["_block"], F.col("_size"), "_block_start"
            ).drop("_size")
        )
    blocks = sorted(sizes.collect())
    offsets = zip(
        (block for block, _ in blocks),
        accumulate((size for _, size in blocks), initial=0),
        strict=False,
    )
    return create_local_df(
        sizes.sparkSession, offsets, schema(_block=LONG, _block_start=LONG)
    )


def range_partitioned_running_total(
    df: DataFrame,
    order_by: SortOrder,
    weight: Column,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`running_total` for a large table. A large group is split across range partitions."""
    # Range boundaries are sampled and can change on recomputation, so materialise the partition IDs first.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy(*by, "_range").agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        *by,
        "_range",
        _exclusive_running_sum(F.col("_total"), by, ["_range"]).alias("_range_start"),
    )
    total = F.col("_range_start") + _exclusive_running_sum(
        weight, [*by, "_range"], order_by
    )
    return (
        lookup_join(partitioned, pin(offsets), [*by, "_range"])
        .withColumn(output_col, total)
        .drop("_range", "_range_start")
    )


def _exclusive_running_sum(
    amount: Column, partition_by: Sequence[str], order_by: SortOrder
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window) - amount
