"""Validation rules for listings, and a job that quarantines invalid rows with their failure reasons."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.audit.log import Phase
from rooftally.domain import ALLOWED_SOURCES
from rooftally.functions.numbers import finite
from rooftally.functions.text import strip
from rooftally.plans.staging import observe_metrics, store
from rooftally.plans.workspace import Workspace

POSITIVE_MEASURES = ("price_eur", "area_m2", "price_per_m2")
ROOM_COUNT_COLUMNS = ("bedrooms", "bathrooms")

OUTCOME_COLUMN = "outcome"
ACCEPTED, QUARANTINED = "accepted", "quarantined"


def build_range_checks() -> dict[str, Column]:
    """Return the valid-range condition for each measure, keyed by column name."""
    return {
        **{name: finite(F.col(name)) > 0 for name in POSITIVE_MEASURES},
        **{name: finite(F.col(name)) >= 0 for name in ROOM_COUNT_COLUMNS},
    }


def is_in_range() -> Column:
    """Return whether all of a listing's measures pass their range checks."""
    return reduce(operator.and_, build_range_checks().values())


def outcome_partition_value(is_accepted: Column) -> Column:
    """Return the partition value for a row: accepted or quarantined."""
    return F.when(is_accepted, ACCEPTED).otherwise(QUARANTINED)


def check_rules(
    listings_df: DataFrame, allowed_sources: Iterable[str] = ALLOWED_SOURCES
) -> DataFrame:
    """Add an ``accepted`` flag and ``failed_checks``, a comma-separated list of the columns that fail validation."""
    is_allowed_source = F.lower(strip(F.col("source"))).isin(
        [source.lower() for source in allowed_sources]
    )
    checks = {**build_range_checks(), "source": is_allowed_source}
    failures_expr = F.concat_ws(
        ",", *(F.when(passed, None).otherwise(name) for name, passed in checks.items())
    )
    failed_checks = F.col("failed_checks")
    checked_df = listings_df.withColumn("failed_checks", failures_expr)
    return checked_df.withColumns(
        {
            "accepted": failed_checks == "",
            "failed_checks": F.when(failed_checks != "", failed_checks),
        }
    )


def quarantine_invalid(
    listings_df: DataFrame,
    workspace: Workspace,
    allowed_sources: Iterable[str] = ALLOWED_SOURCES,
) -> DataFrame:
    """Validate listings and write them to ``validated/outcome=accepted`` or ``validated/outcome=quarantined``.

    Both partitions are written in a single pass and committed together. Returns all stored rows.
    """
    checked_df = check_rules(listings_df, allowed_sources).withColumn(
        OUTCOME_COLUMN, outcome_partition_value(F.col("accepted"))
    )
    observed_df, observation = observe_metrics(
        checked_df, in_range=F.count_if(is_in_range()), accepted=F.count_if("accepted")
    )
    stored_df = store(
        observed_df, workspace.path("validated"), partition_by=[OUTCOME_COLUMN]
    )

    counts = observation.get
    for phase, input_rows, output_rows, reason in (
        (
            Phase.RANGES,
            counts["rows"],
            counts["in_range"],
            "Quarantined listings with unusable measures",
        ),
        (
            Phase.SOURCES,
            counts["in_range"],
            counts["accepted"],
            "Quarantined listings from unknown sources",
        ),
    ):
        workspace.audit.record(
            phase, "listings", input_rows, output_rows, reason, input_rows - output_rows
        )
    return stored_df
