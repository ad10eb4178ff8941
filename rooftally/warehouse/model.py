"""Build a star schema from cleaned listings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.audit.log import Phase
from rooftally.operators.numbering import number_by_key
from rooftally.operators.skew import skew_aware_lookup
from rooftally.plans.staging import temporary_stages
from rooftally.plans.workspace import Workspace
from rooftally.schemas import ROW_NO
from rooftally.warehouse.dimensions import (
    assign_surrogate_keys,
    resolve_dimensions,
    extract_members,
    join_surrogate_keys,
)
from rooftally.warehouse.layout import (
    CITY,
    DIMENSIONS,
    FACT_KEY,
    FACT_TABLE,
    NEIGHBORHOOD,
    SEGMENTED_LAYOUT,
    Dimension,
    Layout,
)
from rooftally.warehouse.star import Star

MODEL_FOLDER = "model"


def build_dimensions(
    source_members: Mapping[Dimension, DataFrame], workspace: Workspace
) -> dict[Dimension, DataFrame]:
    """Build dimensions from scratch, write each to ``model/<table>`` and return the stored tables."""

    def build_dimension(dimension: Dimension, members_df: DataFrame) -> DataFrame:
        return workspace.store(
            assign_surrogate_keys(members_df, dimension), MODEL_FOLDER, dimension.table
        )

    return resolve_dimensions(source_members, build_dimension)


def build_facts(
    clean: DataFrame,
    source_members: Mapping[Dimension, DataFrame],
    dimension_dfs: Mapping[Dimension, DataFrame],
    layout: Layout,
    load_time: datetime,
    first_id: int = 1,
) -> DataFrame:
    """Build one fact row per cleaned listing, with IDs assigned in input order.

    The small dimensions are joined first, so their strings are replaced by surrogate keys before the rows
    are shuffled for the neighborhood join or ID assignment.
    """
    keyed_df = clean
    for dimension in dimension_dfs:
        if dimension != NEIGHBORHOOD:
            keyed_df = join_surrogate_keys(
                keyed_df, dimension, dimension_dfs[dimension]
            )
    key_counts_df = join_surrogate_keys(
        source_members[NEIGHBORHOOD], CITY, dimension_dfs[CITY]
    ).withColumnRenamed("n_listings", "uses")
    keyed_df = skew_aware_lookup(
        keyed_df,
        dimension_dfs[NEIGHBORHOOD],
        [CITY.key, "neighborhood"],
        ROW_NO,
        uses=key_counts_df,
    )
    lineage_cols = {
        "source_record_id": F.col("property_id"),
        "load_timestamp": F.lit(load_time.isoformat()).cast("timestamp_ntz"),
    }
    numbered_df = number_by_key(
        keyed_df, ROW_NO, FACT_KEY, start=first_id, same_keys=clean
    )
    return numbered_df.withColumns(lineage_cols).select(*layout[FACT_TABLE].names)


@temporary_stages()
def build_star(clean: DataFrame, workspace: Workspace) -> Star:
    """Write the six dimensions and the fact table to ``model/``, log row counts and return the stored star schema."""
    source_members = extract_members(clean, DIMENSIONS)
    dimension_dfs = build_dimensions(source_members, workspace)
    workspace.store(
        build_facts(
            clean, source_members, dimension_dfs, SEGMENTED_LAYOUT, workspace.load_time
        ),
        MODEL_FOLDER,
        FACT_TABLE,
    )

    row_counts = {
        table: workspace.rows_written[MODEL_FOLDER, table] for table in SEGMENTED_LAYOUT
    }
    for table in (dimension.table for dimension in DIMENSIONS):
        workspace.audit.record(
            Phase.DIMENSION,
            table,
            row_counts[FACT_TABLE],
            row_counts[table],
            "Numbered the distinct members",
        )
    workspace.audit.record(
        Phase.FACT,
        FACT_TABLE,
        row_counts[FACT_TABLE],
        row_counts[FACT_TABLE],
        "Swapped names for dimension keys",
    )
    return read_star(workspace)


def read_star(workspace: Workspace) -> Star:
    """Read the star schema written by :func:`build_star`."""
    return Star.from_folder(workspace.spark, workspace.path(MODEL_FOLDER))
