"""Market tiers: k-means clustering of cities by mean log unit price and mean log area.

Lloyd's algorithm is initialised from equal-frequency unit price bands and never increases the within-cluster
sum of squares, so the result is deterministic and no worse than those bands. Each iteration is one aggregation
that returns k rows. A warm start on a fixed-size grid summary avoids most of the distributed iterations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.domain import MIN_CITY_LISTINGS
from rooftally.operators.numbering import add_row_numbers
from rooftally.plans.staging import pin

NUM_TIERS = 4

_GRID_CELLS_PER_SIDE = 128
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1_000


def compute_city_features(
    facts: DataFrame, min_listings: int = MIN_CITY_LISTINGS
) -> DataFrame:
    """Return the mean log unit price and mean log area of each city with at least ``min_listings`` listings."""
    cities = (
        facts.filter("price_per_m2 > 0 AND area_m2 > 0")
        .groupBy("country", "city")
        .agg(
            F.expr("avg(ln(price_per_m2)) AS log_price_m2"),
            F.expr("avg(ln(area_m2)) AS log_area"),
            F.expr("count(*) AS n"),
        )
    )
    return cities.filter(F.col("n") >= min_listings).drop("n")


def assign_tiers(cities: DataFrame, num_tiers: int = NUM_TIERS) -> DataFrame:
    """Add ``cluster``, where 1 is the cheapest tier. The tier count is capped at the number of distinct points."""
    # Round so that floating-point summation order cannot separate cities with identical features.
    points = pin(
        cities.withColumns(
            {"x": F.round("log_price_m2", 10), "y": F.round("log_area", 10)}
        )
    )
    stats = points.selectExpr(
        "count(*) AS n",
        "count(DISTINCT x, y) AS distinct",
        "greatest(max(x) - min(x), max(y) - min(y)) AS side",
    ).first()
    k = min(num_tiers, stats.distinct)
    if k <= 1:
        return points.drop("x", "y").withColumn("cluster", F.lit(1))

    centres = _init_centres_on_grid(
        points, k, stats.n, stats.side / _GRID_CELLS_PER_SIDE
    )
    for _ in range(_MAX_ITERATIONS):
        new_centres = _lloyd_step(points, centres, k)
        if (
            new_centres.shape == centres.shape
            and np.abs(new_centres - centres).max() <= _CONVERGENCE_TOLERANCE
        ):
            return points.withColumn(
                "cluster", _nearest_centre(new_centres)["tier"]
            ).drop("x", "y")
        centres = new_centres
    raise RuntimeError(f"the tiers did not settle in {_MAX_ITERATIONS} steps")


def _init_centres_on_grid(
    points: DataFrame, k: int, n: int, cell_width: float
) -> np.ndarray:
    """Compute initial centres with Lloyd's algorithm on the grid cells of k price bands, weighted by city count."""
    band_ends = np.cumsum([n // k + (band < n % k) for band in range(k)])
    band = sum((F.col("position") > int(end)).cast("int") for end in band_ends)
    cells = (
        add_row_numbers(points, ["x", "country", "city"], "position")
        .groupBy(
            band.alias("band"),
            F.floor(F.col("x") / cell_width),
            F.floor(F.col("y") / cell_width),
        )
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n"))
        .select("band", "n", "x", "y")
        .collect()
    )
    cell_array = np.array(sorted(cells))
    labels, weights, coords = (
        cell_array[:, 0].astype(int),
        cell_array[:, 1],
        cell_array[:, 2:],
    )
    for _ in range(_MAX_ITERATIONS):
        centres = np.array(
            [
                np.average(coords[labels == i], 0, weights[labels == i])
                for i in np.unique(labels)
            ]
        )
        new_labels = np.linalg.norm(coords[:, None] - centres, axis=2).argmin(axis=1)
        if (new_labels == labels).all():
            break
        labels = new_labels
    return _sort_by_price(centres)


def _lloyd_step(points: DataFrame, centres: np.ndarray, k: int) -> np.ndarray:
    """Recompute the cluster centres. An empty cluster is reseeded at the city farthest from its nearest centre."""
    clusters = (
        points.withColumn("nearest", _nearest_centre(centres))
        .groupBy("nearest.tier")
        .agg(
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.expr("max(struct(nearest.distance, x, y)) AS worst"),
        )
        .collect()
    )
    new_centres = [(cluster.x, cluster.y) for cluster in clusters]
    if len(new_centres) < k:
        new_centres.append(max(cluster.worst for cluster in clusters)[1:])
    return _sort_by_price(np.array(new_centres))


def _nearest_centre(centres: np.ndarray) -> Column:
    candidates = ", ".join(
        f"struct(hypot(x - ({x!r}D), y - ({y!r}D)) AS distance, {tier} AS tier)"
        for tier, (x, y) in enumerate(centres.tolist(), start=1)
    )
    return F.expr(f"array_min(array({candidates}))")


def _sort_by_price(centres: np.ndarray) -> np.ndarray:
    return np.array(sorted(centres.tolist()))
