"""Deduplication and duplicate counting.

All operators use aggregations, so duplicates of a hot key are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.plans.staging import lookup_join, pin

# Duplicate keys are tracked in a 2**26-bit bitmap, stored as lines of 32 longs. It stays small even when full.
_MARK_LINES = 1 << 15
_WORDS_PER_LINE = 32


def drop_exact_duplicates(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping its minimum and adding a ``copies`` count."""
    data_cols = [column for column in df.columns if column != order_col]
    deduplicated = df.groupBy(*data_cols).agg(
        F.min(order_col).alias(order_col), F.count("*").alias("copies")
    )
    return deduplicated.select(*df.columns, "copies")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key, plus any ``aggregates`` over all rows of the key."""
    return _deduplicate_by_key(df, keys, order_col, F.min_by, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_col: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_col`` per key, plus any ``aggregates`` over all rows of the key."""
    return _deduplicate_by_key(df, keys, order_col, F.max_by, aggregates)


def split_by_key_uniqueness(
    df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique key and possible duplicates, shuffling only key hashes.

    Each repeated hash sets one bit in a bounded bitmap, like a single-hash Bloom filter. There are no false
    negatives, so deduplicating only the possible duplicates is exact. The false positive rate for unique keys is
    about 1.5% per million duplicate keys. ``df`` is read three times and must be deterministic.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    bit_position = {
        "_line": F.pmod(F.shiftright("_hash", 32), F.lit(_MARK_LINES)),
        "_word": F.pmod(F.shiftright("_hash", 6), F.lit(_WORDS_PER_LINE)).cast("byte"),
        "_bit": F.expr("shiftleft(1L, int(_hash & 63))"),
    }
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").withColumns(bit_position)
    )
    words = duplicate_hashes.groupBy("_line", "_word").agg(
        F.bit_or("_bit").alias("_bits")
    )
    bitmap = words.groupBy("_line").agg(
        F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_words")
    )

    joined = lookup_join(hashed.withColumns(bit_position), pin(bitmap), ["_line"])
    is_unique = F.expr("(coalesce(try_element_at(_words, _word), 0) & _bit) = 0")
    return joined.filter(is_unique).select(*df.columns), joined.filter(
        ~is_unique
    ).select(*df.columns)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    select_fn: Callable[[Column, str], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    row = select_fn(
        F.struct(*(column for column in df.columns if column not in keys)), order_col
    ).alias("_row")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    # Spark uses sort-based aggregation for structs, and a high-cardinality leading key speeds up the sort.
    deduplicated = df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(
        row, *agg_exprs
    )
    return deduplicated.select(
        *(column if column in keys else f"_row.{column}" for column in df.columns),
        *aggregates,
    )
