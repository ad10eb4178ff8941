"""Missing value detection and imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from rooftally.functions.numbers import finite
from rooftally.functions.text import marker_to_null
from rooftally.operators.quantiles import column_quantiles
from rooftally.schemas import columns_of_type


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    columns = columns_of_type(df.schema, DoubleType, FloatType)
    return df.withColumns({name: finite(F.col(f"`{name}`")) for name in columns})


def nullify_missing_markers(df: DataFrame) -> DataFrame:
    """Replace missing-value markers such as 'N/A' with null in every string column."""
    columns = columns_of_type(df.schema, StringType)
    return df.withColumns({name: marker_to_null(f"`{name}`") for name in columns})


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each column's nulls with its exact median, or with 0 if it has no values."""
    medians = column_quantiles(df, columns, {"median": 0.5})
    return df.fillna({column: medians[column].median or 0.0 for column in columns})


def null_mask(df: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and a ``<column>_null`` flag for every other column, true for null, NaN and infinite values."""
    flags = [
        f"`{column}` IS NULL AS `{column}_null`"
        for column in df.columns
        if column != key
    ]
    return nullify_non_finite(df).selectExpr(key, *flags)
