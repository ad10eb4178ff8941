"""Unions of DataFrames that each have their own input order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.numbering import number_by_key


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_order_key(
    dfs: Sequence[DataFrame],
    key: str,
    output_col: str,
    key_ranges: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Union the DataFrames and add ``output_col``, a unique integer ordered by DataFrame, then by unique ``key``.

    Each DataFrame's keys are offset past those of the previous one, which avoids a shuffle and preserves
    gaps. Keys are first renumbered consecutively only if the offset keys would overflow 64 bits. The inputs
    are scanned for their minimum and maximum keys unless ``key_ranges`` is given.
    """
    if key_ranges is None:
        bounds_df = union_all(
            df.agg(
                F.lit(index).alias("frame"),
                F.min(key).alias("low"),
                F.max(key).alias("high"),
            )
            for index, df in enumerate(dfs)
        )
        key_ranges = [
            (row.low or 0, row.high or 0) for row in sorted(bounds_df.collect())
        ]
    if sum(high - low + 1 for low, high in key_ranges) >= 2**63:
        renumbered_dfs = [number_by_key(df, key, "_packed") for df in dfs]
        return union_with_order_key(renumbered_dfs, "_packed", output_col).drop(
            "_packed"
        )

    shifted_dfs, offset = [], 1
    for df, (low, high) in zip(dfs, key_ranges, strict=True):
        shifted_dfs.append(
            df.withColumn(output_col, F.col(key).cast("long") - low + offset)
        )
        offset += high - low + 1
    return union_all(shifted_dfs)
