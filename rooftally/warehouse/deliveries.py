"""Append a batch (delivery) of clean listings to an existing warehouse with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rooftally.audit.log import Phase
from rooftally.functions.hashing import fingerprint
from rooftally.operators.stacking import union_all
from rooftally.plans.staging import temporary_stages
from rooftally.plans.workspace import Workspace
from rooftally.warehouse.dimensions import (
    lookup_existing_members,
    build_new_members,
    resolve_dimensions,
    extract_members,
)
from rooftally.warehouse.layout import (
    FACT_KEY,
    FACT_TABLE,
    SEGMENT,
    Dimension,
    get_foreign_keys,
    get_primary_keys,
)
from rooftally.warehouse.loading import Warehouse
from rooftally.warehouse.model import build_facts
from rooftally.warehouse.relabelling import resegment
from rooftally.warehouse.star import Star


class DeliveryConflict(ValueError):
    """Raised when a batch name is already registered with different listings."""


@temporary_stages()
def append_delivery(
    clean: DataFrame,
    warehouse: Warehouse,
    delivery: str,
    workspace: Workspace,
    as_delivered: DataFrame | None = None,
) -> DataFrame:
    """Insert new dimension members, append one fact per listing and return the batch's stored facts.

    Every step is idempotent. Members are inserted only if they do not exist. The batch's fact ID range is
    reserved under the name ``delivery`` before any fact is written, and only the missing IDs in that range
    are written. A resubmitted or interrupted batch is therefore stored once, and reusing its name for
    different content raises :class:`DeliveryConflict`. Cleaning depends on the run date, so pass the raw
    listings in ``as_delivered`` to keep the checksum stable when retrying on another day.

    New prices shift the luxury thresholds, so a warehouse that stores segments is fully resegmented.
    """
    warehouse.finish_rewrite()
    existing_star = warehouse.star()
    max_keys = _get_max_keys(existing_star)
    listing_count = clean.count()
    id_range = _reserve_fact_ids(
        warehouse,
        delivery,
        listing_count,
        _compute_checksum(as_delivered or clean),
        max_keys[FACT_KEY],
    )
    inserted_counts: dict[str, int] = {}

    def upsert_dimension(dimension: Dimension, incoming: DataFrame) -> DataFrame:
        existing_members = lookup_existing_members(
            incoming, existing_star.table(dimension.table), dimension
        )
        max_key = max_keys[dimension.key]
        new_members = build_new_members(
            incoming, existing_members, dimension, existing_star.layout, max_key
        )
        inserted_counts[dimension.table] = warehouse.append(
            dimension.table, new_members
        )
        inserted_members = (
            warehouse.star()
            .table(dimension.table)
            .filter(F.col(dimension.key) > max_key)
        )
        return existing_members.unionByName(
            inserted_members.select(*existing_members.columns)
        )

    incoming_members = extract_members(clean, existing_star.dimensions)
    resolved_members = resolve_dimensions(incoming_members, upsert_dimension)
    facts = build_facts(
        clean,
        incoming_members,
        resolved_members,
        existing_star.layout,
        workspace.load_time,
        id_range.first_id,
    )
    in_batch = F.col(FACT_KEY).between(id_range.first_id, id_range.last_id)
    if max_keys[FACT_KEY] >= id_range.first_id:
        facts = facts.join(existing_star.facts.filter(in_batch), FACT_KEY, "left_anti")
    inserted_counts[FACT_TABLE] = warehouse.append(FACT_TABLE, facts)

    for table in existing_star.layout:
        input_count = listing_count if table == FACT_TABLE else inserted_counts[table]
        reason = f"Appended delivery {delivery}"
        workspace.audit.record(
            Phase.LOAD,
            table,
            input_count,
            inserted_counts[table],
            reason,
            input_count - inserted_counts[table],
        )
    if SEGMENT in existing_star.dimensions:
        resegment(warehouse, workspace.audit)
    return warehouse.star().facts.filter(in_batch)


def _get_max_keys(star: Star) -> dict[str, int]:
    """Return each key's maximum across all tables, so that new members never reuse an orphaned foreign key."""
    primary_keys = get_primary_keys(star.layout)
    table_maxima = union_all(
        star.table(table).agg(
            *(
                F.max(column).alias(column)
                for column in (key, *get_foreign_keys(star.layout, table))
            )
        )
        for table, key in primary_keys.items()
    ).collect()
    return {
        key: max((row[key] for row in table_maxima if row[key] is not None), default=0)
        for key in primary_keys.values()
    }


def _compute_checksum(df: DataFrame) -> str:
    """Sum the row hashes into a checksum that is independent of row order and partitioning."""
    hashes = df.select(*fingerprint(sorted(df.columns), "row"))
    return ":".join(
        map(
            str,
            hashes.agg(
                *(
                    F.sum(hashes[column].cast("decimal(38)"))
                    for column in hashes.columns
                )
            ).first(),
        )
    )


def _reserve_fact_ids(
    warehouse: Warehouse,
    delivery: str,
    row_count: int,
    checksum: str,
    max_stored_id: int,
) -> Row:
    """Return the batch's reserved fact ID range, reserving the next available range if the batch is new."""
    batch_log = warehouse.deliveries()
    if existing := batch_log.filter(F.col("delivery") == delivery).first():
        if existing.last_id - existing.first_id + 1 != row_count:
            raise DeliveryConflict(
                f"delivery {delivery!r} was submitted before with a different number of listings"
            )
        if existing.content != checksum:
            raise DeliveryConflict(
                f"delivery {delivery!r} was submitted before with different content"
            )
        return existing
    max_id = batch_log.agg(F.greatest(F.max("last_id"), F.lit(max_stored_id))).first()[
        0
    ]
    reservation = Row(
        delivery=delivery,
        first_id=max_id + 1,
        last_id=max_id + row_count,
        content=checksum,
    )
    warehouse.record_delivery(reservation)
    return reservation
