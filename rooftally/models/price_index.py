"""A yearly price index adjusted for the mix of neighborhoods and property types listed.

Log unit price is modelled with cell and year fixed effects, where a cell is a (neighborhood, property type) pair.
There can be billions of cells, but their effects drop out of the normal equations (Frisch-Waugh-Lovell).
Spark aggregates each cell's contribution to the reduced system, which has one equation per country and year.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.warehouse.layout import CITY, NEIGHBORHOOD, PROPERTY_TYPE, TIME
from rooftally.warehouse.star import Star

_CELL_KEYS = ["country", NEIGHBORHOOD.key, PROPERTY_TYPE.key]
_INDEX_SCHEMA = "country STRING, year INT, total_properties BIGINT, index_value DOUBLE"


def compute_mix_adjusted_index(star: Star) -> DataFrame:
    """Return the property count and price index per country and year.

    The index is 100 in the country's earliest year, and null for years not connected to it through shared cells.
    """
    all_years = (
        star.table(TIME.table)
        .select(F.array_sort(F.collect_set(F.year("scraping_date"))))
        .first()[0]
    )

    # Nested so that it is pickled by value and the executors need only NumPy and Arrow.
    def solve_country(equations: pa.Table) -> pa.Table:
        equations = equations.sort_by("year")
        year_indices = np.searchsorted(all_years, equations["year"].to_numpy())
        overlap = np.array(equations["overlap"].to_pylist())[:, year_indices]

        is_connected = np.arange(len(year_indices)) == 0
        for _ in year_indices:
            is_connected |= (overlap[is_connected] > 0).any(axis=0)
        non_base_indices = np.flatnonzero(is_connected)[1:]

        laplacian = np.diag(overlap.sum(axis=1)) - overlap
        year_effects = np.zeros(len(year_indices))
        year_effects[non_base_indices] = np.linalg.solve(
            laplacian[np.ix_(non_base_indices, non_base_indices)],
            equations["excess"].to_numpy()[non_base_indices],
        )
        index_values = pa.array(100 * np.exp(year_effects), mask=~is_connected)
        return equations.select(["country", "year", "total_properties"]).append_column(
            "index_value", index_values
        )

    facts = star.matched(CITY, TIME).filter("price_per_m2 > 0")
    return (
        _build_year_equations(facts, all_years)
        .groupBy("country")
        .applyInArrow(solve_country, _INDEX_SCHEMA)
    )


def _build_year_equations(facts: DataFrame, all_years: list[int]) -> DataFrame:
    """Return the sum of cell-demeaned log prices and the cell overlap with every year, per country and year."""
    cell_years = facts.groupBy(*_CELL_KEYS, "year").agg(
        F.expr("count(*) AS n"), F.expr("sum(ln(price_per_m2)) AS logs")
    )
    cells = cell_years.groupBy(*_CELL_KEYS).agg(
        F.expr("sum(n) AS cell_size"),
        F.expr("sum(logs) / sum(n) AS cell_mean"),
        F.expr("collect_list(struct(year, n, logs)) AS years"),
    )
    overlaps = [
        F.expr(f"coalesce(sum(n / cell_size * sizes[{year}]), 0D)")
        for year in all_years
    ]
    return (
        cells.withColumn("sizes", F.map_from_arrays("years.year", "years.n"))
        .selectExpr("country", "cell_size", "cell_mean", "sizes", "inline(years)")
        .groupBy("country", "year")
        .agg(
            F.expr("sum(n) AS total_properties"),
            F.expr("sum(logs - n * cell_mean) AS excess"),
            F.array(*overlaps).cast("array<double>").alias("overlap"),
        )
    )
