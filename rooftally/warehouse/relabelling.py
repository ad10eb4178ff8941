"""Recompute a warehouse's stored segments using a single luxury threshold per country."""

from __future__ import annotations

from pyspark.sql import functions as F

from rooftally.audit.log import AuditLog, Phase
from rooftally.domain import LUXURY, LUXURY_QUANTILE, STANDARD
from rooftally.operators.segments import (
    THRESHOLD_COLUMN,
    label_luxury,
    luxury_thresholds,
)
from rooftally.plans.staging import create_local_df, temporary_stages
from rooftally.warehouse.layout import CITY, FACT_TABLE, SEGMENT
from rooftally.warehouse.loading import LoadError, Warehouse


@temporary_stages()
def resegment(
    warehouse: Warehouse, audit: AuditLog, quantile: float = LUXURY_QUANTILE
) -> int:
    """Recompute thresholds from all stored prices, relabel the facts and return the number of changed rows.

    Facts without a country are labelled standard and keep their stored threshold. If no rows change, the
    fact table is not rewritten.
    """
    if SEGMENT.table not in warehouse.layout:
        raise LoadError(
            f"{warehouse.location} stores no segments; its reports compute them as they go"
        )
    warehouse.finish_rewrite()
    star = warehouse.star()
    segment_keys = _ensure_segment_keys(warehouse)
    segment_struct = F.struct(SEGMENT.key, THRESHOLD_COLUMN)
    thresholds_df = luxury_thresholds(star.matched(CITY), quantile)
    relabelled_df = label_luxury(
        star.wide(CITY).withColumn("stored", segment_struct).drop(THRESHOLD_COLUMN),
        thresholds_df,
    ).withColumns(
        {
            SEGMENT.key: F.when(F.col("luxury_label") == LUXURY, segment_keys[LUXURY])
            .otherwise(segment_keys[STANDARD])
            .cast("long"),
            THRESHOLD_COLUMN: F.coalesce(
                THRESHOLD_COLUMN, f"stored.{THRESHOLD_COLUMN}"
            ),
        }
    )
    row_count, changed_count = relabelled_df.agg(
        F.count("*"), F.count_if(segment_struct != F.col("stored"))
    ).first()
    if changed_count:
        warehouse.rewrite_facts(relabelled_df)
    audit.record(
        Phase.LUXURY,
        FACT_TABLE,
        row_count,
        row_count,
        "Relabelled against one threshold per country",
        0,
        changed_count,
    )
    return changed_count


def _ensure_segment_keys(warehouse: Warehouse) -> dict[str, int]:
    """Return the lowest surrogate key for each label, inserting any missing labels.

    New keys never collide with existing ones, including those referenced only by orphaned facts.
    """
    star = warehouse.star()
    segments_df = star.table(SEGMENT.table)
    valid_segments_df = segments_df.filter(F.col("luxury_label").isin(STANDARD, LUXURY))
    segment_keys = dict(
        valid_segments_df.groupBy("luxury_label").agg(F.min(SEGMENT.key)).collect()
    )
    if missing_labels := [
        label for label in (STANDARD, LUXURY) if label not in segment_keys
    ]:
        used_keys_df = segments_df.select(SEGMENT.key).union(
            star.facts.select(SEGMENT.key)
        )
        new_rows = list(
            enumerate(
                missing_labels,
                1 + (used_keys_df.agg(F.max(SEGMENT.key)).first()[0] or 0),
            )
        )
        warehouse.append(
            SEGMENT.table,
            create_local_df(warehouse.spark, new_rows, segments_df.schema),
        )
        segment_keys |= {label: key for key, label in new_rows}
    return segment_keys
