"""Outlier detection and trimming."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rooftally.domain import TRIM_QUANTILE
from rooftally.operators.quantiles import column_quantiles

# Tukey's rule: a value more than this many interquartile ranges outside the quartiles is an outlier.
IQR_MULTIPLIER = 1.5
OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}


def iqr_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences for the given quartiles."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def is_outlier(value: Column, q1: Column, q3: Column) -> Column:
    """Return whether the value lies strictly outside the IQR fences."""
    return ~value.between(*iqr_fences(q1, q3))


def outlier_flags(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return an outlier predicate for each column, which can be counted in any later scan of ``df``."""
    return flags_from_quartiles(column_quantiles(df, columns, OUTER_QUARTILES))


def flags_from_quartiles(quartiles: Mapping[str, Row]) -> dict[str, Column]:
    """Build :func:`outlier_flags` from precomputed :data:`OUTER_QUARTILES`."""
    return {
        column: is_outlier(
            F.col(f"`{column}`"),
            F.lit(row.q1).cast("double"),
            F.lit(row.q3).cast("double"),
        )
        for column, row in quartiles.items()
    }


def within_upper_quantile(
    df: DataFrame, columns: Sequence[str], probability: float = TRIM_QUANTILE
) -> Column:
    """Return a predicate that is true where every column is at or below its quantile over ``df``.

    The limits are literals, which allows predicate pushdown.
    """
    return within_limits(column_quantiles(df, columns, {"limit": probability}))


def within_limits(limits: Mapping[str, Row]) -> Column:
    """Return a predicate that is true where every column is at or below its ``limit``."""
    return reduce(
        operator.and_,
        (F.col(column) <= F.lit(row.limit) for column, row in limits.items()),
    )


def trim_upper_quantile(
    df: DataFrame, columns: Sequence[str], probability: float = TRIM_QUANTILE
) -> DataFrame:
    """Drop rows where any of ``columns`` is null or above its quantile, computed over the unfiltered input."""
    return df.filter(within_upper_quantile(df, columns, probability))
