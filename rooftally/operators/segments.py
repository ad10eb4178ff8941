"""Price-based segmentation of each country's market into luxury and standard listings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rooftally.domain import LUXURY_QUANTILE
from rooftally.functions.listings import is_luxury, luxury_label
from rooftally.operators.quantiles import column_and_group_quantiles, group_quantiles
from rooftally.plans.staging import lookup_join

THRESHOLD_COLUMN = "luxury_threshold_country"


def luxury_thresholds(
    listings_df: DataFrame, probability: float = LUXURY_QUANTILE
) -> DataFrame:
    """Return the exact price quantile per non-null country, as ``country`` and ``luxury_threshold_country``."""
    with_country_df = listings_df.filter("country IS NOT NULL")
    return group_quantiles(
        with_country_df, "price_eur", ["country"], {THRESHOLD_COLUMN: probability}
    ).drop("n_values")


def thresholds_and_quantiles(
    listings_df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    probability: float = LUXURY_QUANTILE,
) -> tuple[DataFrame, dict[str, Row]]:
    """Compute :func:`luxury_thresholds` and the overall ``quantiles`` of ``columns`` in the same scans."""
    all_quantiles = {**quantiles, THRESHOLD_COLUMN: probability}
    quantiles_by_column, countries_df = column_and_group_quantiles(
        listings_df, columns, "price_eur", "country", all_quantiles
    )
    return countries_df.select("country", THRESHOLD_COLUMN), quantiles_by_column


def label_luxury(listings_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add the country's threshold, the ``luxury_segment`` flag and ``luxury_label``. The threshold is inclusive."""
    luxury_flag = is_luxury(F.col("price_eur"), F.col(THRESHOLD_COLUMN))
    label_cols = {
        "luxury_segment": luxury_flag,
        "luxury_label": luxury_label(luxury_flag),
    }
    return lookup_join(listings_df, thresholds_df, ["country"]).withColumns(label_cols)
