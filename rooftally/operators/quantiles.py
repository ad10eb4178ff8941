"""Exact, linearly interpolated quantiles computed without collecting a group's values in one task.

Spark's ``percentile`` keeps every distinct value of a group in the memory of one task, and a country can
hold half of all listings. This module locates the target ranks with histograms instead (radix selection):

1. Round each value to its leading bits and count the rows in each resulting histogram *cell*. The counts
   are partially aggregated map-side, so only the histogram is shuffled.
2. A cumulative sum over a group's cells identifies the cell containing each target rank. The value at that
   rank is known if the cell has one distinct value, or if the rank is the cell's first or last.
3. Otherwise the cell is *unresolved* (``_open``), and the next scan splits only those cells using more bits.

A double has 53 significant bits, so four scans always suffice; amounts in cents need two. With few groups,
the histograms have a few thousand cells regardless of row count, so step 2 runs on the driver. If they turn
out to be too large to collect, step 2 uses a window function over each group's cells.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftally.plans.staging import (
    broadcast_if_small,
    collect_if_small,
    create_local_df,
    lookup_join,
    pin,
)
from rooftally.schemas import DOUBLE, LONG, schema

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_DOUBLE_BITS = 53
# Significant bits kept in each scan. With many groups, start coarser so partial aggregation stays effective.
_BITS_FOR_FEW_GROUPS = (10, 28, 41, _DOUBLE_BITS)
_BITS_FOR_MANY_GROUPS = (7, 26, 41, _DOUBLE_BITS)


class _HistogramCell(NamedTuple):
    low: float
    high: float
    size: int
    label: float
    group: tuple


def group_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    many_groups: bool = False,
) -> DataFrame:
    """Return one row per group with finite values: its keys, ``n_values`` and a column per quantile.

    ``quantiles`` maps output column names to probabilities. Null is a valid group key. The result is computed
    eagerly and is ready to be joined back. ``many_groups`` skips the attempt to collect the histograms.
    """
    quantiles_df = _compute_quantiles(df, value_col, group_cols, quantiles, many_groups)
    return broadcast_if_small(quantiles_df).select(*group_cols, "n_values", *quantiles)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> dict[str, Row]:
    """Return ``n_values`` and the requested quantiles for each column, sharing scans across columns.

    A column without finite values has ``n_values`` 0 and None for its quantiles.
    """
    if not columns:
        return {}
    casts_sql = ", ".join(f"CAST(`{column}` AS DOUBLE)" for column in columns)
    unpivoted_df = df.selectExpr(
        f"posexplode(array({casts_sql})) AS (_column, _number)"
    )
    quantiles_df = _compute_quantiles(
        unpivoted_df, "_number", ["_column"], quantiles, many_groups=False
    )
    return _index_quantiles_by_column(quantiles_df, columns, quantiles)


def column_and_group_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    value_col: str,
    group_col: str,
    quantiles: Mapping[str, float],
) -> tuple[dict[str, Row], DataFrame]:
    """Compute :func:`column_quantiles` and the :func:`group_quantiles` of each non-null group in the same scans."""
    column_exprs = [
        f"{index}, NULL, CAST(`{column}` AS DOUBLE)"
        for index, column in enumerate(columns)
    ]
    stack_exprs = [
        *column_exprs,
        f"-1, `{group_col}`, if(`{group_col}` IS NULL, NULL, CAST(`{value_col}` AS DOUBLE))",
    ]
    unpivoted_df = df.selectExpr(
        f"stack({len(stack_exprs)}, {', '.join(stack_exprs)}) AS (_column, _group, _number)"
    )
    quantiles_df = _compute_quantiles(
        unpivoted_df, "_number", ["_column", "_group"], quantiles, many_groups=False
    )
    groups_df = (
        broadcast_if_small(quantiles_df)
        .filter("_column < 0")
        .select(F.col("_group").alias(group_col), "n_values", *quantiles)
    )
    return (
        _index_quantiles_by_column(
            quantiles_df.filter("_column >= 0"), columns, quantiles
        ),
        groups_df,
    )


def _index_quantiles_by_column(
    quantiles_df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> dict[str, Row]:
    rows_by_column = {columns[row["_column"]]: row for row in quantiles_df.collect()}
    default_row = Row(n_values=0, **dict.fromkeys(quantiles))
    return {
        column: Row(
            **{
                name: rows_by_column.get(column, default_row)[name]
                for name in ("n_values", *quantiles)
            }
        )
        for column in columns
    }


def _compute_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    many_groups: bool,
) -> DataFrame:
    if not all(0 <= probability <= 1 for probability in quantiles.values()):
        raise ValueError(f"probabilities must lie between 0 and 1: {dict(quantiles)}")
    keys = [f"`{key}`" for key in group_cols]
    values_df = df.selectExpr(*keys, f"CAST(`{value_col}` AS DOUBLE) AS _value").filter(
        "abs(_value) < double('inf')"
    )
    rows = (
        None
        if many_groups
        else _compute_quantiles_on_driver(values_df, keys, list(quantiles.values()))
    )
    if rows is None:
        return _compute_quantiles_with_windows(values_df, group_cols, quantiles)
    fields = [
        *values_df.schema[:-1],
        *schema(n_values=LONG, **dict.fromkeys(quantiles, DOUBLE)),
    ]
    return create_local_df(df.sparkSession, rows, StructType(fields))


def _round_to_bits_sql(bits: int) -> str:
    """Return SQL that rounds ``_value`` to ``bits`` significant bits (Veltkamp splitting), preserving order."""
    if bits == _DOUBLE_BITS:
        return "_value"
    clamped = "greatest(least(_value, 1e290D), -1e290D)"
    scaled = f"{clamped} * {2 ** (_DOUBLE_BITS - bits) + 1}D"
    return f"{scaled} - ({scaled} - {clamped})"


def _build_histogram(values_df: DataFrame, keys: Sequence[str], bits: int) -> DataFrame:
    return values_df.groupBy(*keys, F.expr(f"{_round_to_bits_sql(bits)} AS _cell")).agg(
        F.expr("count(*) AS _size"),
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
    )


def _compute_quantiles_on_driver(
    values_df: DataFrame, keys: list[str], probabilities: list[float]
) -> list[tuple] | None:
    """Return each group's keys, count and quantiles, or None as soon as a histogram is too large to collect."""
    cells: list[_HistogramCell] = []
    for bits in _BITS_FOR_FEW_GROUPS:
        histogram = collect_if_small(_build_histogram(values_df, keys, bits))
        if histogram is None:
            return None
        for *group, label, size, low, high in zip(
            *histogram.to_pydict().values(), strict=True
        ):
            cells.append(_HistogramCell(low, high, size, label, tuple(group)))

        cells.sort(key=lambda cell: (repr(cell.group), cell.low))
        group_results = [
            _quantiles_from_cells(list(group), probabilities)
            for _, group in groupby(cells, lambda cell: repr(cell.group))
        ]
        unresolved_labels = {
            cell.label
            for _, unresolved_cells in group_results
            for cell in unresolved_cells
        }
        if not unresolved_labels:
            break
        # A cell that is unresolved in one group is split in all groups, so a simple filter can select its values.
        cells_to_split = [cell for cell in cells if cell.label in unresolved_labels]
        cells = [cell for cell in cells if cell.label not in unresolved_labels]
        values_df = values_df.filter(
            f"_value >= {min(cell.low for cell in cells_to_split)!r}D AND _value <= {max(cell.high for cell in cells_to_split)!r}D"
            f" AND {_round_to_bits_sql(bits)} IN ({', '.join(f'{label!r}D' for label in sorted(unresolved_labels))})"
        )
    return [row for row, _ in group_results]


def _quantiles_from_cells(
    cells: list[_HistogramCell], probabilities: Iterable[float]
) -> tuple[tuple, list[_HistogramCell]]:
    """Return a group's result row from its sorted cells, plus any unresolved cells that make it provisional."""
    cumulative_counts = list(accumulate(cell.size for cell in cells))
    unresolved_cells = []

    def value_at_rank(rank: int) -> float:
        index = bisect_right(cumulative_counts, rank)
        cell = cells[index]
        last_rank = cumulative_counts[index] - 1
        if cell.low < cell.high and last_rank - cell.size + 1 < rank < last_rank:
            unresolved_cells.append(cell)
        return cell.high if rank == last_rank else cell.low

    def interpolate(position: float) -> float:
        lower = value_at_rank(math.floor(position))
        upper = value_at_rank(math.ceil(position))
        return lower + (upper - lower) * (position - math.floor(position))

    quantile_values = [
        interpolate(probability * (cumulative_counts[-1] - 1))
        for probability in probabilities
    ]
    return (*cells[0].group, cumulative_counts[-1], *quantile_values), unresolved_cells


def _compute_quantiles_with_windows(
    values_df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Refine the cells until all are resolved, and return the pinned per-group summary."""
    keys = [f"`{key}`" for key in group_cols]
    group_size_sql = f"sum(_size) OVER ({_partition_by_clause(keys)})"
    cells_df = _build_histogram(values_df, keys, _BITS_FOR_MANY_GROUPS[0])
    summary_df = pin(
        _summarize_cells(
            _with_rank_ranges(cells_df, keys, keys, "0", group_size_sql),
            keys,
            quantiles,
        )
    )
    for coarse_bits, fine_bits in pairwise(_BITS_FOR_MANY_GROUPS):
        if summary_df.filter("_open").isEmpty():
            break
        unresolved_df = (
            _explode_cells(broadcast_if_small(summary_df), keys)
            .filter("_open")
            .selectExpr(
                *keys,
                "n_values",
                "_cell",
                "_first AS _base",
                "_low AS _from",
                "_high AS _to",
            )
        )
        binned_df = values_df.withColumn(
            "_cell", F.expr(_round_to_bits_sql(coarse_bits))
        )
        candidates_df = lookup_join(
            binned_df, unresolved_df, [*group_cols, "_cell"], "inner"
        ).filter("_value BETWEEN _from AND _to")
        parent_keys = [*keys, "n_values", "_base"]
        refined_df = _with_rank_ranges(
            _build_histogram(candidates_df, parent_keys, fine_bits),
            keys,
            parent_keys,
            "_base",
            "n_values",
        )
        resolved_df = _explode_cells(summary_df, keys).filter("NOT _open").drop("_open")
        summary_df = pin(
            _summarize_cells(refined_df.unionByName(resolved_df), keys, quantiles)
        )
    return summary_df


def _partition_by_clause(keys: list[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def _with_rank_ranges(
    cells_df: DataFrame,
    keys: list[str],
    partition_keys: list[str],
    first_rank_sql: str,
    group_size_sql: str,
) -> DataFrame:
    """Add each cell's inclusive rank range, ``_first`` to ``_last``, starting from ``first_rank_sql``."""
    window_sql = f"{_partition_by_clause(partition_keys)} ORDER BY _cell ROWS UNBOUNDED PRECEDING"
    end_rank_sql = f"{first_rank_sql} + sum(_size) OVER ({window_sql})"
    return cells_df.selectExpr(
        *keys,
        f"{group_size_sql} AS n_values",
        "_cell",
        f"{end_rank_sql} - _size AS _first",
        f"{end_rank_sql} - 1 AS _last",
        "_low",
        "_high",
    )


def _summarize_cells(
    cells_df: DataFrame, keys: list[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Aggregate to one row per group, with the cells containing target ranks and the quantiles.

    The quantiles are valid only once all of those cells are resolved.
    """
    positions = {
        name: f"({float(probability)!r}D * (n_values - 1))"
        for name, probability in quantiles.items()
    }
    ranks = [
        f"{round_fn}{position}"
        for position in positions.values()
        for round_fn in ("floor", "ceil")
    ]
    contains_rank = " OR ".join(
        f"({rank} >= _first AND {rank} <= _last)" for rank in ranks
    )
    has_interior_rank = " OR ".join(
        f"({rank} > _first AND {rank} < _last)" for rank in ranks
    )

    def value_at_rank_sql(rank: str) -> str:
        return f"max(CASE WHEN {rank} = _first THEN _low WHEN {rank} > _first THEN _high END)"

    def interpolate_sql(position: str) -> str:
        lower = value_at_rank_sql(f"floor{position}")
        upper = value_at_rank_sql(f"ceil{position}")
        return f"{lower} + ({upper} - {lower}) * ({position} - floor{position})"

    return (
        cells_df.filter(contains_rank)
        .withColumn("_open", F.expr(f"_low < _high AND ({has_interior_rank})"))
        .groupBy(*keys, "n_values")
        .agg(
            F.expr("bool_or(_open) AS _open"),
            F.expr(
                "collect_list(struct(_cell, _first, _last, _low, _high, _open)) AS _cells"
            ),
            *(
                F.expr(f"{interpolate_sql(position)} AS `{name}`")
                for name, position in positions.items()
            ),
        )
    )


def _explode_cells(summary_df: DataFrame, keys: list[str]) -> DataFrame:
    return summary_df.selectExpr(*keys, "n_values", "inline(_cells)")
