"""Price regression and luxury classification from a home's location, type, size and date.

Both models are fitted in the same two stages, each of which needs one aggregation of the facts:

1. A generalised linear model on the numeric features and the most frequent countries, types and sources. Rows
   with the same features, rounded to one decimal, become one weighted example, which bounds the MLlib input size.
2. An offset for every country, type, source, city and neighborhood, regardless of cardinality. Each is one
   regularised Newton step on the residuals of the preceding terms. Unseen levels get no offset.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.skew import skew_aware_lookup
from rooftally.plans.concurrency import run_concurrently_by_key
from rooftally.plans.staging import (
    lookup_join,
    materialize,
    pin,
    release_stages,
    temporary_stages,
)
from rooftally.warehouse.layout import FACT_KEY

Family = Literal["gaussian", "binomial"]

_CATEGORICAL_COLUMNS = ("country", "property_type_id", "source_id")
_NEIGHBORHOOD_KEYS = ("city_id", "neighborhood_id")
_OFFSET_KEY_SETS = (
    *((name,) for name in _CATEGORICAL_COLUMNS),
    ("city_id",),
    _NEIGHBORHOOD_KEYS,
)

_RIDGE_PENALTY = 1e-4
# The Fisher information at which a level's offset is shrunk to half of its unregularised value.
_SHRINKAGE = {"gaussian": 5.0, "binomial": 1.0}
# Floating-point sums depend on row order; rounding keeps results reproducible across runs.
_DECIMALS = 6


class ConvergenceError(RuntimeError):
    """Raised when the linear model does not converge within the iteration limit."""


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters and valid feature ranges.

    A numeric value is used only within its valid range: an area above 1,000 square metres is a plot size and says
    little about the home. Missing, below-range and above-range values each get an indicator feature instead. The
    ``joint_levels`` most frequent levels of each categorical column are fitted jointly with the numeric features;
    all levels get an offset. ``max_log_odds`` clips the luxury model's offsets, because the Newton step overshoots
    when a level's labels are nearly all the same. A fit that has not converged to within ``tolerance`` after
    ``max_iterations`` raises :class:`ConvergenceError`.
    """

    area_m2: tuple[float, float] = (10, 1000)
    rooms: tuple[float, float] = (0, 10)
    years: tuple[int, int] = (1950, 2100)
    joint_levels: int = 32
    max_log_odds: float = 3.0
    max_iterations: int = 100
    tolerance: float = 1e-6


DEFAULT_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class HomeModel:
    """A fitted model: a linear predictor and, optionally, an offset lookup table for each key set."""

    family: Family
    settings: ModelSettings
    linear_score: Column
    offsets: Mapping[tuple[str, ...], DataFrame] = field(default_factory=dict)

    def predict(self, facts: DataFrame) -> DataFrame:
        """Add ``prediction``: the expected label, which for a binomial model is a probability."""
        features = _build_numeric_features(self.settings)
        scored = (
            facts.withColumns(features)
            .withColumn("prediction", self.linear_score)
            .drop(*features)
        )
        for keys, offsets in reversed(self.offsets.items()):
            is_large = keys == _NEIGHBORHOOD_KEYS
            scored = (
                skew_aware_lookup(scored, offsets, keys, FACT_KEY)
                if is_large
                else lookup_join(scored, offsets, keys)
            )
            scored = scored.withColumn(
                "prediction", F.expr("prediction + coalesce(_offset, 0)")
            ).drop("_offset")
        if self.family == "binomial":
            scored = scored.withColumn(
                "prediction", F.expr("1 / (1 + exp(-prediction))")
            )
        return scored


def fit_home_model(
    homes: DataFrame,
    label: Column,
    family: Family,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> HomeModel:
    """Fit a model to facts with ``country`` and ``year`` columns. No feature derives from a price or an identifier."""
    training = homes.withColumn("label", label.cast("double"))
    base_model = HomeModel(
        family, settings, _fit_linear_score(training, family, settings)
    )

    information_sql = "prediction * (1 - prediction)" if family == "binomial" else "1D"
    group_stats = materialize(
        base_model.predict(training)
        .groupBy(*_CATEGORICAL_COLUMNS, *_NEIGHBORHOOD_KEYS)
        .agg(
            F.expr("sum(label - prediction) AS residual"),
            F.expr(f"sum({information_sql}) AS information"),
        )
    )
    newton_step = F.sum("residual") / (F.sum("information") + _SHRINKAGE[family])
    if family == "binomial":
        newton_step = F.least(
            F.greatest(newton_step, F.lit(-settings.max_log_odds)),
            F.lit(settings.max_log_odds),
        )
    offsets, residuals = {}, group_stats
    for keys in _OFFSET_KEY_SETS:
        persist_fn = materialize if keys == _NEIGHBORHOOD_KEYS else pin
        offsets[keys] = persist_fn(
            residuals.groupBy(*keys).agg(
                F.round(newton_step, _DECIMALS).alias("_offset")
            )
        )
        new_residual = F.expr("residual - information * _offset")
        residuals = (
            lookup_join(residuals, offsets[keys], keys)
            .withColumn("residual", new_residual)
            .drop("_offset")
        )
    release_stages(group_stats)
    return HomeModel(family, settings, base_model.linear_score, offsets)


def estimate_prices(
    facts: DataFrame, is_holdout: Column, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``is_holdout`` and ``estimated_price`` to facts with a positive price, training on non-holdout rows."""
    priced = facts.filter("price_eur > 0").withColumn("is_holdout", is_holdout)
    model = fit_home_model(
        priced.filter("NOT is_holdout"), F.ln("price_eur"), "gaussian", settings
    )
    estimate = F.expr("greatest(rint(exp(least(prediction, 700)) * 100) / 100, 0.01D)")
    return (
        model.predict(priced).withColumn("estimated_price", estimate).drop("prediction")
    )


def estimate_luxury_probability(
    facts: DataFrame,
    is_luxury: Column,
    is_holdout: Column,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``is_luxury``, ``is_holdout`` and ``luxury_probability``, training on non-holdout rows."""
    homes = facts.withColumns({"is_luxury": is_luxury, "is_holdout": is_holdout})
    model = fit_home_model(
        homes.filter("NOT is_holdout"), F.col("is_luxury"), "binomial", settings
    )
    return model.predict(homes).withColumnRenamed("prediction", "luxury_probability")


def _build_numeric_features(settings: ModelSettings) -> dict[str, Column]:
    feature_specs = {
        "area_m2": ("ln(area_m2 / 100)", settings.area_m2),
        "bedrooms": ("bedrooms - 3", settings.rooms),
        "bathrooms": ("bathrooms - 2", settings.rooms),
        "year": ("(year - 2015) / 10", settings.years),
    }
    features = {}
    for name, (centred_sql, (low, high)) in feature_specs.items():
        features[f"_{name}"] = F.expr(
            f"if({name} BETWEEN {low} AND {high}, {centred_sql}, 0D)"
        )
        for suffix, condition in {
            "missing": "IS NULL",
            "low": f"< {low}",
            "high": f"> {high}",
        }.items():
            features[f"_{name}_{suffix}"] = F.expr(f"if({name} {condition}, 1D, 0D)")
    return features


@temporary_stages()
def _fit_linear_score(
    training: DataFrame, family: Family, settings: ModelSettings
) -> Column:
    numeric_features = _build_numeric_features(settings)
    rounded = (
        (F.rint(feature * 10) / 10).alias(name)
        for name, feature in numeric_features.items()
    )
    examples = materialize(
        training.groupBy(*_CATEGORICAL_COLUMNS, *rounded).agg(
            F.avg("label").alias("label"), F.count("*").alias("weight")
        )
    )
    candidates = [
        *map(F.col, numeric_features),
        F.expr("_year * _year"),
        *_one_hot_encode_top_levels(examples, settings.joint_levels),
    ]
    has_variance = F.array(*(F.min(feature) < F.max(feature) for feature in candidates))
    min_label, max_label, feature_mask = examples.agg(
        F.zeroifnull(F.min("label")), F.zeroifnull(F.max("label")), has_variance
    ).first()
    features = [
        feature
        for feature, is_selected in zip(candidates, feature_mask, strict=True)
        if is_selected
    ]
    if max_label - min_label < 10**-_DECIMALS or not features:
        # MLlib cannot fit a constant label or all-constant features, so fall back to an intercept-only model.
        rate = min(max(min_label, 0.001), 0.999)
        return F.lit(min_label if family == "gaussian" else math.log(rate / (1 - rate)))

    # Allow one extra iteration to detect convergence: a fit that stops before using it has converged.
    solver_params = {"maxIter": settings.max_iterations + 1, "tol": settings.tolerance}
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE_PENALTY, **solver_params
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(F.array(*features)))
    )
    if model.summary.numIterations > settings.max_iterations:
        raise ConvergenceError(
            f"the {family} fit did not converge in {settings.max_iterations} iterations"
        )
    terms = [
        round(float(coef), _DECIMALS) * x
        for coef, x in zip(model.coefficients, features, strict=True)
    ]
    return sum(terms, F.lit(round(model.intercept, _DECIMALS)))


def _one_hot_encode_top_levels(examples: DataFrame, top_n: int) -> list[Column]:
    def encode_column(name: str) -> list[Column]:
        levels = (
            examples.groupBy(name)
            .agg(F.sum("weight").alias("homes"))
            .orderBy(F.desc("homes"), name)
            .take(top_n)
        )
        return [F.col(name).eqNullSafe(level).cast("double") for level, _ in levels]

    return [
        flag
        for flags in run_concurrently_by_key(
            examples.sparkSession, _CATEGORICAL_COLUMNS, encode_column
        ).values()
        for flag in flags
    ]
