"""Price history and entity resolution for repeated listings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.hashing import fingerprint
from rooftally.functions.numbers import finite
from rooftally.functions.text import strip_to_null
from rooftally.operators.components import connected_components
from rooftally.operators.missing import nullify_non_finite
from rooftally.operators.periods import build_validity_periods
from rooftally.operators.skew import salted_lookup
from rooftally.plans.staging import lookup_join, materialize
from rooftally.schemas import LISTING_KEY, ROW_NO

HOME_CATEGORY_COLUMNS = ("country", "city", "neighborhood", "property_type")
HOME_SIZE_COLUMNS = ("area_m2", "bedrooms", "bathrooms")
PRICE_TOLERANCE_PCT = 3

_ID_HASH_COLUMNS = ["id_high", "id_low"]
_DESCRIPTION_HASH_COLUMNS = ["description_high", "description_low"]


def build_price_history(listings_df: DataFrame) -> DataFrame:
    """Return one row per listing and constant-price period, using observations with a valid key, date and price."""
    trimmed_df = listings_df.withColumns(
        {name: strip_to_null(F.col(name)) for name in LISTING_KEY}
    )
    valid_df = trimmed_df.dropna(subset=[*LISTING_KEY, "scraping_date"]).filter(
        finite(F.col("price_eur")) > 0
    )
    periods_df = build_validity_periods(
        valid_df, LISTING_KEY, "price_eur", "scraping_date", ROW_NO
    )
    return periods_df.withColumnRenamed("previous_value", "previous_price")


def cluster_duplicate_listings(
    listings_df: DataFrame, tolerance_pct: float = PRICE_TOLERANCE_PCT
) -> DataFrame:
    """Return each row's ``cluster_id`` (the minimum ``row_no`` in its connected component) and ``cluster_size``.

    Rows match if they share a source and ID, or if they have the same description and prices within the
    tolerance. To avoid pairwise comparison, description matches are resolved by sorting on price, which
    groups rows into *homes*. Only IDs that span multiple homes then become graph edges.
    """
    if tolerance_pct <= 0:
        raise ValueError("the price tolerance must be positive")
    homes_df = materialize(
        _assign_homes(
            materialize(_build_match_keys(listings_df, tolerance_pct)), tolerance_pct
        )
    )
    clusters_df = materialize(_link_homes_by_id(homes_df))
    return salted_lookup(
        homes_df, clusters_df.drop("uses"), ["home"], clusters_df, ROW_NO
    ).selectExpr(
        ROW_NO,
        "coalesce(cluster_id, home) AS cluster_id",
        "coalesce(cluster_size, home_size) AS cluster_size",
    )


def _build_match_keys(listings_df: DataFrame, tolerance_pct: float) -> DataFrame:
    """Compute ID and description hashes (null if incomplete) and a price band narrower than the tolerance."""

    def all_not_null(columns: Sequence[str]) -> str:
        return " AND ".join(f"{column} IS NOT NULL" for column in columns)

    description_columns = [*HOME_CATEGORY_COLUMNS, *HOME_SIZE_COLUMNS]
    normalized_columns = {
        name: F.lower(strip_to_null(F.col(name)))
        for name in (*LISTING_KEY, *HOME_CATEGORY_COLUMNS)
    }
    return nullify_non_finite(listings_df.withColumns(normalized_columns)).select(
        ROW_NO,
        *fingerprint(LISTING_KEY, "id", all_not_null(LISTING_KEY)),
        *fingerprint(
            description_columns,
            "description",
            f"{all_not_null(description_columns)} AND price_eur > 0",
        ),
        "price_eur",
        F.floor(F.ln("price_eur") / (0.9 * math.log1p(tolerance_pct / 100))).alias(
            "band"
        ),
    )


def _assign_homes(match_keys_df: DataFrame, tolerance_pct: float) -> DataFrame:
    """Return each row's ID hash, its ``home`` (the minimum ``row_no`` in the group) and its ``home_size``."""
    bands_df = materialize(_chain_price_bands(match_keys_df, tolerance_pct))
    # Null description hashes never match but would all shuffle to one task, so salt them to avoid skew.
    salted_df = match_keys_df.withColumn(
        _DESCRIPTION_HASH_COLUMNS[0], F.coalesce(_DESCRIPTION_HASH_COLUMNS[0], ROW_NO)
    )
    return salted_lookup(
        salted_df,
        bands_df.drop("uses"),
        [*_DESCRIPTION_HASH_COLUMNS, "band"],
        bands_df,
        ROW_NO,
    ).selectExpr(
        ROW_NO,
        *_ID_HASH_COLUMNS,
        f"coalesce(home, {ROW_NO}) AS home",
        "coalesce(home_size, 1) AS home_size",
    )


def _chain_price_bands(match_keys_df: DataFrame, tolerance_pct: float) -> DataFrame:
    """Return the price bands of each multi-row home, with the home's minimum ``row_no`` and size.

    A home is a sequence of bands, each within the tolerance of the previous one (gaps and islands). The
    window runs over bands rather than rows, so partitions stay bounded even for the most frequent description.
    """
    bands_df = (
        match_keys_df.dropna(subset=_DESCRIPTION_HASH_COLUMNS)
        .groupBy(*_DESCRIPTION_HASH_COLUMNS, "band")
        .agg(
            F.min(ROW_NO).alias("first_row"),
            F.count("*").alias("uses"),
            F.min("price_eur").alias("lowest"),
            F.max("price_eur").alias("highest"),
        )
    )
    band_window = Window.partitionBy(*_DESCRIPTION_HASH_COLUMNS).orderBy("band")
    chain_window = Window.partitionBy(*_DESCRIPTION_HASH_COLUMNS, "chain")
    is_within_tolerance = 100 * F.col("lowest") <= (100 + tolerance_pct) * F.lag(
        "highest"
    ).over(band_window)
    return (
        bands_df.withColumn("breaks", F.when(is_within_tolerance, 0).otherwise(1))
        .withColumn("chain", F.sum("breaks").over(band_window))
        .withColumns(
            {
                "home": F.min("first_row").over(chain_window),
                "home_size": F.sum("uses").over(chain_window),
            }
        )
        .filter("home_size > 1")
        .select(*_DESCRIPTION_HASH_COLUMNS, "band", "uses", "home", "home_size")
    )


def _link_homes_by_id(homes_df: DataFrame) -> DataFrame:
    """Cluster homes that share a listing ID, adding an edge from each home to the minimum home for that ID."""
    with_id_df = homes_df.dropna(subset=_ID_HASH_COLUMNS)
    shared_ids_df = materialize(
        with_id_df.groupBy(*_ID_HASH_COLUMNS)
        .agg(
            F.min("home").alias("anchor"),
            F.max("home").alias("highest"),
            F.count("*").alias("uses"),
        )
        .filter("anchor < highest")
    )
    edges_df = materialize(
        salted_lookup(
            with_id_df,
            shared_ids_df.select(*_ID_HASH_COLUMNS, "anchor"),
            _ID_HASH_COLUMNS,
            shared_ids_df,
            ROW_NO,
        )
        .dropna(subset="anchor")
        .selectExpr("home AS a", "anchor AS b", "home_size")
        .distinct()
    )
    nodes_df = edges_df.selectExpr("a AS node", "home_size").distinct()
    return _with_cluster_totals(
        materialize(lookup_join(nodes_df, connected_components(edges_df), ["node"]))
    )


def _with_cluster_totals(members_df: DataFrame) -> DataFrame:
    """Add the cluster ID and size to each home. The join is salted because one component may hold most homes."""
    aggregations = (
        F.min("node").alias("cluster_id"),
        F.sum("home_size").alias("cluster_size"),
        F.count("*").alias("uses"),
    )
    clusters_df = materialize(members_df.groupBy("component").agg(*aggregations))
    return salted_lookup(
        members_df, clusters_df.drop("uses"), ["component"], clusters_df, "node"
    ).selectExpr("node AS home", "home_size AS uses", "cluster_id", "cluster_size")
