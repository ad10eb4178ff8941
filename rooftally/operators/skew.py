"""Lookup joins on skewed keys, for lookup tables that are too large to broadcast.

Adaptive query execution would split a hot key's partition, but then reads the matching lookup partition
once per split. Instead, hot keys are joined first against a small subset of the lookup table. Their rows
need nothing from the main join, so their join key is salted to distribute them across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.plans.staging import (
    broadcast_if_small,
    fits_broadcast,
    has_few_rows,
    lookup_join,
    pin,
)

HOT_KEY_ROWS = 100_000

# Outside the 10,000 most frequent keys, no key can account for more than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


def skew_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    unique: str,
    same_keys: DataFrame | None = None,
    uses: DataFrame | None = None,
) -> DataFrame:
    """Left-join a materialized lookup table that grows with the data, checking for hot keys only if it is large.

    Unless per-key row counts are passed in ``uses``, they are estimated from a sample of ``df``, or of
    ``same_keys`` if given (a cheaper source of the same keys). They affect only partitioning, not the result.
    """
    if has_few_rows(lookup_df):
        return df.join(lookup_df, list(keys), "left")
    if uses is None:
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
        sample_df = (
            (df if same_keys is None else same_keys)
            .select(*keys)
            .sample(fraction, seed=0)
        )
        uses = sample_df.groupBy(*keys).agg((F.count("*") / fraction).alias("uses"))
    return salted_lookup(df, lookup_df, keys, uses, unique)


def null_safe_skew_aware_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], unique: str
) -> DataFrame:
    """Run a null-safe :func:`skew_aware_lookup` on keys of any type, for a lookup table that is usually small."""
    if not keys or fits_broadcast(lookup_df) or has_few_rows(lookup_df):
        return lookup_join(df, lookup_df, keys)
    join_cols = {"_name_hash": F.xxhash64(*keys), "_name": F.struct(*keys)}
    joined_df = skew_aware_lookup(
        df.withColumns(join_cols),
        lookup_df.withColumns(join_cols).drop(*keys),
        list(join_cols),
        unique,
    )
    return joined_df.drop(*join_cols)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    uses: DataFrame,
    unique: str,
) -> DataFrame:
    """Left-join a materialized lookup table with one row per key, salting the hot keys.

    ``uses`` holds the row count of each key in ``df``. The salt is a hash of the ``unique`` column and
    temporarily replaces the first join key, which must be a long.
    """
    hot_keys_df = (
        uses.filter(F.col("uses") > HOT_KEY_ROWS)
        .orderBy(F.desc("uses"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_lookup_df = pin(
        lookup_df.join(hot_keys_df.select(*keys), list(keys), "left_semi")
    )
    if hot_lookup_df.isEmpty():
        return df.join(lookup_df, list(keys), "left")

    first_key = keys[0]
    value_cols = [column for column in lookup_df.columns if column not in keys]
    hot_joined_df = df.join(
        broadcast_if_small(hot_lookup_df).select(
            *keys, F.struct(*value_cols).alias("_hot")
        ),
        list(keys),
        "left",
    )
    salted_key = F.when(F.col("_hot").isNull(), F.col(first_key)).otherwise(
        F.xxhash64(unique)
    )
    return (
        hot_joined_df.withColumns({"_key": F.col(first_key), first_key: salted_key})
        .join(lookup_df, list(keys), "left")
        .withColumns(
            {
                first_key: F.col("_key"),
                **{
                    name: F.expr(f"nvl2(_hot, _hot.{name}, {name})")
                    for name in value_cols
                },
            }
        )
        .drop("_key", "_hot")
    )
