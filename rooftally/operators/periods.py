"""Collapse each key's timestamped observations into validity periods (SCD Type 2).

This normally uses one window partition per key, but a placeholder ID can cause heavy skew. Such hot keys
are range-partitioned into slices that are windowed separately. Cross-slice context (the previous value
and the next period) is joined back from a summary table with one row per key and slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.operators import skew
from rooftally.plans.staging import lookup_join, materialize, pin

# Cap the slice count: slices much smaller than a shuffle partition only add overhead to the range shuffle.
_SLICES_PER_PARTITION = 4


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], value_col: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    """Return one row per run of equal non-null ``value_col`` per key, ordered by ``time_col`` and ``tiebreak_col``.

    Adds ``version`` (1-based), ``valid_from``, ``valid_to`` (the next period's start), ``sightings`` (the
    period's row count) and ``previous_value``.
    """
    # Prepend a hash of the keys so that the count shuffles narrower rows and the sort is faster.
    hashed_keys = ["_hash", *keys]
    records = df.select(
        F.xxhash64(*keys), *keys, value_col, time_col, tiebreak_col
    ).toDF(*hashed_keys, "_value", "valid_from", "_tiebreak")
    hot_keys = pin(
        records.groupBy("_hash")
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > skew.HOT_KEY_ROWS)
    )
    if hot_keys.isEmpty():
        periods = _build_partition_periods(records, hashed_keys)
    else:
        target_slices = math.ceil(
            hot_keys.agg(F.sum("_rows")).first()[0] / skew.HOT_KEY_ROWS
        )
        num_slices = min(
            target_slices,
            _SLICES_PER_PARTITION
            * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        regular_df, hot_df = (
            lookup_join(records, hot_keys, ["_hash"], how)
            for how in ("left_anti", "left_semi")
        )
        periods = _build_partition_periods(regular_df, hashed_keys).unionByName(
            _build_sliced_periods(hot_df, hashed_keys, num_slices)
        )
    return periods.selectExpr(
        *keys,
        "CAST(version AS INT) AS version",
        f"_value AS `{value_col}`",
        "valid_from",
        "valid_to",
        "_end - _start AS sightings",
        "previous_value",
    )


def _build_partition_periods(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Build the periods of each window partition. A period covers the row positions ``[_start, _end)``."""
    window = Window.partitionBy(*partition_by).orderBy("valid_from", "_tiebreak")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = df.withColumns(
        {
            "previous_value": F.lag("_value").over(window),
            "_start": F.row_number().over(window).cast("long"),
            "_rows": F.count("*").over(unbounded_window),
        }
    ).filter("NOT previous_value <=> _value")
    return changes.withColumns(
        {
            "version": F.row_number().over(window).cast("long"),
            "valid_to": F.lead("valid_from").over(window),
            "_end": F.coalesce(F.lead("_start").over(window), F.col("_rows") + 1),
        }
    ).drop("_rows", "_tiebreak")


def _build_sliced_periods(
    df: DataFrame, keys: Sequence[str], num_slices: int
) -> DataFrame:
    """Build periods within each slice, then merge those that span a slice boundary."""
    partitioned = df.repartitionByRange(num_slices, *keys, "valid_from", "_tiebreak")
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_periods = materialize(_build_partition_periods(sliced, [*keys, "_slice"]))

    with_context = lookup_join(
        slice_periods,
        pin(_compute_slice_context(slice_periods, keys)),
        [*keys, "_slice"],
    )
    return with_context.filter("version > 1 OR NOT _continues").selectExpr(
        *keys,
        "_value",
        "valid_from",
        "coalesce(previous_value, _value_before) AS previous_value",
        "_rows_before + _start AS _start",
        "_periods_before + version - CAST(_continues AS INT) AS version",
        "if(_end > _slice_rows, _next_period.valid_from, valid_to) AS valid_to",
        "if(_end > _slice_rows, coalesce(_next_period.position, _key_rows + 1), _rows_before + _end) AS _end",
    )


def _compute_slice_context(slice_periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each slice's offsets and previous value, whether it continues an earlier period, and the next period."""
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    following_slices = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = slice_periods.groupBy(*keys, "_slice").agg(
        F.expr("count(*) AS _pieces"),
        F.expr("max(_end) - 1 AS _slice_rows"),
        F.expr("max_by(_value, version) AS _last_value"),
        F.expr("min_by(struct(_value, valid_from, valid_to, _end), version) AS _head"),
    )
    first_new_period = F.expr("""
        CASE
            WHEN NOT _continues THEN struct(_rows_before + 1 AS position, _head.valid_from AS valid_from)
            WHEN _pieces > 1 THEN struct(_rows_before + _head._end AS position, _head.valid_to AS valid_from)
        END
        """)
    return (
        summaries.withColumn("_value_before", F.lag("_last_value").over(slice_window))
        .withColumns(
            {
                "_continues": F.expr("_value_before <=> _head._value"),
                "_rows_before": F.coalesce(
                    F.sum("_slice_rows").over(preceding_slices), F.lit(0)
                ),
                "_key_rows": F.sum("_slice_rows").over(Window.partitionBy(*keys)),
            }
        )
        .withColumns(
            {
                "_periods_before": F.coalesce(
                    F.expr("sum(_pieces - CAST(_continues AS INT))").over(
                        preceding_slices
                    ),
                    F.lit(0),
                ),
                "_next_period": F.min(first_new_period).over(following_slices),
            }
        )
    )
