"""Build and upsert dimension tables. Surrogate keys are consecutive and assigned in order of first appearance."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import calendar_attributes
from rooftally.operators.numbering import number_by_key, add_row_numbers
from rooftally.operators.skew import null_safe_skew_aware_lookup
from rooftally.plans.concurrency import run_concurrently_by_key
from rooftally.plans.staging import (
    append,
    localize_if_small,
    lookup_join,
    materialize,
    pin,
)
from rooftally.schemas import ROW_NO
from rooftally.warehouse.layout import (
    CITY,
    NEIGHBORHOOD,
    SEGMENTED_LAYOUT,
    TIME,
    Dimension,
    Layout,
)

_NEIGHBORHOOD_NAME_COLUMNS = ("neighborhood", *CITY.natural_key)


def extract_members(
    listings: DataFrame, dimensions: Sequence[Dimension]
) -> dict[Dimension, DataFrame]:
    """Return each dimension's distinct members in the listings, with their minimum ``row_no`` and ``n_listings``.

    All dimensions are extracted in a single scan. Neighborhoods still carry their city's natural key;
    :func:`join_surrogate_keys` adds its surrogate key.
    """
    grouping_sets = {
        dim: _NEIGHBORHOOD_NAME_COLUMNS if dim == NEIGHBORHOOD else dim.natural_key
        for dim in dimensions
    }
    columns = list(dict.fromkeys(chain(*grouping_sets.values())))
    all_members = materialize(
        listings.groupingSets(list(grouping_sets.values()), *columns).agg(
            F.grouping_id().alias("_left_out"),
            F.min(ROW_NO).alias(ROW_NO),
            F.count("*").alias("n_listings"),
        )
    )

    def select_members(dimension: Dimension) -> DataFrame:
        grouping_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grouping_sets[dimension]
        )
        members = all_members.filter(F.col("_left_out") == grouping_id).select(
            *grouping_sets[dimension], ROW_NO, "n_listings"
        )
        return members if dimension.grows else localize_if_small(members) or members

    return run_concurrently_by_key(listings.sparkSession, dimensions, select_members)


def assign_surrogate_keys(
    members: DataFrame,
    dimension: Dimension,
    layout: Layout = SEGMENTED_LAYOUT,
    key_offset: int = 0,
) -> DataFrame:
    """Convert extracted members into dimension rows with surrogate keys starting at ``key_offset + 1``."""
    if members.isLocal():
        numbered = add_row_numbers(members, [ROW_NO], dimension.key)
    else:
        numbered = number_by_key(members, ROW_NO, dimension.key)
    derived_columns = (
        calendar_attributes(F.col("scraping_date")) if dimension == TIME else {}
    )
    dimension_df = numbered.withColumns(
        {dimension.key: F.col(dimension.key) + key_offset, **derived_columns}
    )
    return dimension_df.select(*layout[dimension.table].names)


def build_new_members(
    incoming: DataFrame,
    existing: DataFrame,
    dimension: Dimension,
    layout: Layout,
    key_offset: int,
) -> DataFrame:
    """Build dimension rows for the incoming members that are not in ``existing``."""
    new_members = lookup_join(
        incoming,
        existing.select(*dimension.natural_key),
        dimension.natural_key,
        "left_anti",
    )
    return assign_surrogate_keys(
        _materialize_members(new_members, dimension), dimension, layout, key_offset
    )


def lookup_existing_members(
    incoming: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Look up the surrogate keys of incoming members that already exist, using the lowest key for duplicates."""
    matched = lookup_join(existing, incoming, dimension.natural_key, "left_semi")
    keys = matched.groupBy(*dimension.natural_key).agg(
        F.min(dimension.key).alias(dimension.key)
    )
    return _materialize_members(keys, dimension)


def join_surrogate_keys(
    df: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Add the dimension's surrogate key by joining on its natural key. ``df`` must have a ``row_no`` column."""
    keys = (
        members
        if members.isLocal()
        else members.select(dimension.key, *dimension.natural_key)
    )
    return null_safe_skew_aware_lookup(df, keys, dimension.natural_key, ROW_NO)


def resolve_dimensions(
    incoming: Mapping[Dimension, DataFrame],
    resolve: Callable[[Dimension, DataFrame], DataFrame],
) -> dict[Dimension, DataFrame]:
    """Apply ``resolve`` to each dimension's incoming members and return the results by dimension.

    Dimensions are processed concurrently, except that neighborhoods run after cities because they need city keys.
    """

    def resolve_with_dependents(dimension: Dimension) -> dict[Dimension, DataFrame]:
        members = {dimension: resolve(dimension, incoming[dimension])}
        if dimension == CITY and NEIGHBORHOOD in incoming:
            members[NEIGHBORHOOD] = resolve(
                NEIGHBORHOOD,
                join_surrogate_keys(incoming[NEIGHBORHOOD], CITY, members[CITY]),
            )
        return members

    spark = next(iter(incoming.values())).sparkSession
    results = run_concurrently_by_key(
        spark, [dim for dim in incoming if dim != NEIGHBORHOOD], resolve_with_dependents
    )
    return {
        dimension: members
        for result in results.values()
        for dimension, members in result.items()
    }


def upsert_cities(listings: DataFrame, path: str) -> DataFrame:
    """Append new cities from the listings to the city dimension stored at ``path``.

    The merge is insert-only and idempotent: existing rows never change. Returns the merged dimension
    with ``is_new`` and each city's ``n_listings``.
    """
    reader = listings.sparkSession.read.schema(SEGMENTED_LAYOUT[CITY.table])
    existing = reader.parquet(path)
    max_key = existing.agg(F.max(CITY.key)).first()[0] or 0
    incoming = extract_members(listings, [CITY])[CITY]
    append(build_new_members(incoming, existing, CITY, SEGMENTED_LAYOUT, max_key), path)
    return lookup_join(reader.parquet(path), incoming, CITY.natural_key).select(
        *existing.columns,
        (F.col(CITY.key) > max_key).alias("is_new"),
        F.zeroifnull("n_listings").alias("n_listings"),
    )


def _materialize_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    return materialize(members) if dimension.grows else pin(members)
