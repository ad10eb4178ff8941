"""Distribution statistics for histograms, density curves, box plots and pair plots."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rooftally.functions.numbers import finite
from rooftally.operators.outliers import is_outlier
from rooftally.operators.quantiles import QUARTILES, column_quantiles, group_quantiles
from rooftally.operators.skew import null_safe_skew_aware_lookup
from rooftally.plans.staging import (
    broadcast_if_small,
    create_local_df,
    lookup_join,
    pin,
)
from rooftally.schemas import DOUBLE, INT, LONG, TEXT, schema

FIVE_NUMBER_QUANTILES = {"low": 0.0, **QUARTILES, "high": 1.0}

# Binned KDE: values in the same 1/64-bandwidth cell are merged at their mean, and the kernel is truncated
# at nine bandwidths. The combined error at any point is at most 0.3% of the peak density.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9


def bin_number(value: Column, low: Column, high: Column, num_bins: Column) -> Column:
    """Return a value's 1-based equal-width bin. The last bin includes ``high``; constant data has one bin."""
    bin_index = F.least(num_bins, 1 + F.floor((value - low) * num_bins / (high - low)))
    return F.when(value.isNotNull(), F.when(high > low, bin_index).otherwise(1))


def histogram(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    num_bins: int,
    value_range: Sequence[float | None] | None = None,
) -> DataFrame:
    """Count each group's values in ``num_bins`` equal-width bins shared by all groups, including empty bins.

    Pass a precomputed minimum and maximum as ``value_range`` to avoid an extra scan.
    """
    df = df.filter(finite(F.col(value_col)).isNotNull())
    low, high = (
        F.lit(bound).cast("double")
        for bound in value_range or _compute_column_ranges(df, [value_col])[value_col]
    )
    counts = df.groupBy(
        *by,
        bin_number(F.col(value_col), low, high, F.lit(num_bins))
        .cast("int")
        .alias("bin"),
    ).count()
    return (
        counts.groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "_counts"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(num_bins))))
        .select(
            *by,
            "bin",
            *_bin_edges(low, high, F.lit(num_bins)),
            F.expr("coalesce(_counts[bin], 0) AS n_values"),
        )
    )


def automatic_bin_count(summary: Row) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts for a five-number summary."""
    if summary.high == summary.low:
        return 1
    sturges = math.ceil(math.log2(summary.n_values) + 1)
    if summary.q3 == summary.q1:
        return sturges
    freedman_diaconis = (
        (summary.high - summary.low)
        * math.cbrt(summary.n_values)
        / (2 * (summary.q3 - summary.q1))
    )
    return max(sturges, math.ceil(min(freedman_diaconis, 2**62)))


def automatic_histograms(
    df: DataFrame, columns: Sequence[str], summaries: Mapping[str, Row] | None = None
) -> DataFrame:
    """Return the non-empty histogram bins of each column, sized by :func:`automatic_bin_count`.

    Pass the columns' precomputed :data:`FIVE_NUMBER_QUANTILES` as ``summaries`` to avoid recomputing them.
    """
    summaries = summaries or column_quantiles(df, columns, FIVE_NUMBER_QUANTILES)
    bin_specs = create_local_df(
        df.sparkSession,
        [
            (
                index,
                column,
                summaries[column].low,
                summaries[column].high,
                automatic_bin_count(summaries[column]),
            )
            for index, column in enumerate(columns)
        ],
        schema(_column=INT, column_name=TEXT, _low=DOUBLE, _high=DOUBLE, n_bins=LONG),
    )
    bin_params = F.col("_low"), F.col("_high"), F.col("n_bins")
    value_array = F.array(*(finite(F.col(column).cast("double")) for column in columns))
    values = df.select(F.posexplode(value_array).alias("_column", "_value")).filter(
        "_value IS NOT NULL"
    )
    binned = lookup_join(values, bin_specs, ["_column"]).withColumn(
        "bin", bin_number(F.col("_value"), *bin_params)
    )
    counts = binned.groupBy("column_name", "bin", *bin_params).agg(
        F.count("*").alias("n_values")
    )
    return counts.select(
        "column_name", "bin", "n_bins", *_bin_edges(*bin_params), "n_values"
    )


def density_aggregates(value_col: str) -> list[Column]:
    """Return the aggregates that define a group's KDE grid and bandwidth."""
    return [
        F.expr(f"count({value_col}) AS _n"),
        F.expr(f"min({value_col}) AS _low"),
        F.expr(f"max({value_col}) AS _high"),
        F.expr(
            f"stddev_samp({value_col}) * pow(count({value_col}), -0.2D) AS bandwidth"
        ),
    ]


def density(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    num_points: int = 200,
    shapes: DataFrame | None = None,
) -> DataFrame:
    """Estimate each group's Gaussian kernel density at evenly spaced points, using Scott's rule for the bandwidth.

    Values are first binned into narrow cells, so the kernel is evaluated per cell rather than per row.
    Groups with fewer than two distinct values are omitted. Pass each group's precomputed
    :func:`density_aggregates` as ``shapes`` to avoid recomputing them.
    """
    values = df.select(*by, finite(F.col(value_col)).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    shapes = shapes or broadcast_if_small(
        pin(values.groupBy(*by).agg(*density_aggregates("_value")))
    )
    shapes = shapes.filter("_high > _low").selectExpr(
        *by,
        "_n",
        "_low",
        "_high",
        "bandwidth",
        f"(_high - _low) / {num_points - 1} AS _step",
    )
    cells = (
        lookup_join(values, shapes, by, "inner")
        .groupBy(
            *by,
            F.expr(
                f"floor((_value - _low) * {_CELLS_PER_BANDWIDTH} / bandwidth) AS _cell"
            ),
        )
        .agg(F.expr("count(*) AS _weight"), F.expr("avg(_value) AS _centre"))
    )
    first_index = (
        f"greatest(0, floor((_centre - _low - {_KERNEL_RADIUS} * bandwidth) / _step))"
    )
    last_index = f"least({num_points - 1}, ceil((_centre - _low + {_KERNEL_RADIUS} * bandwidth) / _step))"
    distance = "((_low + _index * _step - _centre) / bandwidth)"
    kernels = (
        lookup_join(cells, shapes, by)
        .withColumn("_index", F.expr(f"explode(sequence({first_index}, {last_index}))"))
        .selectExpr(
            *by, "_index", f"_weight * exp(-0.5D * {distance} * {distance}) AS _mass"
        )
    )
    zero_grid = shapes.selectExpr(
        *by, f"explode(sequence(0L, {num_points - 1}L)) AS _index", "0D AS _mass"
    )
    masses = (
        kernels.unionByName(zero_grid)
        .groupBy(*by, "_index")
        .agg(F.expr("sum(_mass) AS _mass"))
    )
    return lookup_join(masses, shapes, by).selectExpr(
        *by,
        "CAST(_index + 1 AS INT) AS point",
        f"if(_index = {num_points - 1}, _high, _low + _index * _step) AS `{value_col}`",
        "bandwidth",
        "_mass / (_n * bandwidth * sqrt(2 * pi())) AS density",
    )


def histogram_curves(
    df: DataFrame, columns: Sequence[str], summaries: Mapping[str, Row] | None = None
) -> DataFrame:
    """Return each column's :func:`density`, plus ``curve_count`` scaled to match :func:`automatic_histograms`."""
    summaries = summaries or column_quantiles(df, columns, FIVE_NUMBER_QUANTILES)
    scale_rows = [
        (
            column,
            summary.n_values,
            (summary.high - summary.low) / automatic_bin_count(summary),
        )
        for column in columns
        if (summary := summaries[column]).n_values
    ]
    scales = create_local_df(
        df.sparkSession,
        scale_rows,
        schema(column_name=TEXT, n_values=LONG, _width=DOUBLE),
    )
    curves = density(
        df.unpivot([], list(columns), "column_name", "value"), "value", ["column_name"]
    )
    return lookup_join(curves, scales, ["column_name"]).selectExpr(
        "column_name",
        "point",
        "value",
        "n_values",
        "bandwidth",
        "density",
        "density * n_values * _width curve_count",
    )


def box_statistics(
    df: DataFrame, value_col: str, by: Sequence[str], many_groups: bool = False
) -> DataFrame:
    """Return each group's count, exact quartiles, whiskers (extremes within the IQR fences) and outlier count."""
    value = F.col(value_col)
    values = df.select(*by, value_col).filter(finite(value).isNotNull())
    outlier_flag = is_outlier(value, F.col("q1"), F.col("q3"))
    return (
        null_safe_skew_aware_lookup(
            values,
            group_quantiles(values, value_col, by, QUARTILES, many_groups),
            by,
            value_col,
        )
        .groupBy(*by)
        .agg(
            *(F.first(name).alias(name) for name in ("n_values", *QUARTILES)),
            F.min(F.when(~outlier_flag, value)).alias("whisker_low"),
            F.max(F.when(~outlier_flag, value)).alias("whisker_high"),
            F.count_if(outlier_flag).alias("outliers"),
        )
    )


def joint_histograms(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], num_bins: int
) -> DataFrame:
    """Return each group's non-empty 2D histogram cells for every column pair, including the diagonal.

    Rows are pre-aggregated by their full combination of bins, so only the counts are exploded into pairs.
    """
    ranges = _compute_column_ranges(df, columns)
    bin_columns = [
        bin_number(F.col(name), *ranges[name], F.lit(num_bins)).cast("int").alias(name)
        for name in columns
    ]
    pairs = ", ".join(
        f"struct('{x}' AS x_column, '{y}' AS y_column, `{x}` AS x_bin, `{y}` AS y_bin)"
        for x, y in combinations_with_replacement(columns, 2)
    )
    return (
        df.groupBy(*by, *bin_columns)
        .agg(F.count("*").alias("_rows"))
        .selectExpr(*by, "_rows", f"inline(array({pairs}))")
        .filter("x_bin IS NOT NULL AND y_bin IS NOT NULL")
        .groupBy(*by, "x_column", "y_column", "x_bin", "y_bin")
        .agg(F.sum("_rows").alias("n_values"))
    )


def _compute_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[Column, Column]]:
    ranges = df.selectExpr(
        *(f"array(min(`{name}`), max(`{name}`)) AS `{name}`" for name in columns)
    ).first()
    return {
        name: tuple(F.lit(bound).cast("double") for bound in ranges[name])
        for name in columns
    }


def _bin_edges(low: Column, high: Column, num_bins: Column) -> list[Column]:
    bin_index = F.col("bin")
    return [
        (low + (bin_index - 1) * (high - low) / num_bins).alias("bin_low"),
        (low + bin_index * (high - low) / num_bins).alias("bin_high"),
    ]
