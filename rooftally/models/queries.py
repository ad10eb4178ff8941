"""Price and market models exposed as named queries over a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.domain import LUXURY
from rooftally.models import hedonic, price_index, tiers, valuation
from rooftally.warehouse.layout import CITY, FACT_KEY, TIME
from rooftally.warehouse.star import Star

# Every fifth fact row is held out of training to measure accuracy. All rows are scored.
HOLDOUT_MODULUS = 5


def hedonic_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log price on log area, bedrooms and bathrooms for each country."""
    return hedonic.fit_hedonic_prices(Star.from_data_dir(spark, data_dir).matched(CITY))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly price index per country, controlling for neighborhood and property type."""
    return price_index.compute_mix_adjusted_index(Star.from_data_dir(spark, data_dir))


def price_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a valuation model on location, property type, size and date, and estimate a price for every fact row."""
    estimates = valuation.estimate_prices(
        Star.from_data_dir(spark, data_dir).wide(CITY, TIME), _is_holdout()
    )
    return estimates.select(FACT_KEY, "price_eur", "is_holdout", "estimated_price")


def luxury_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a luxury property classifier without price as a feature, and score every fact row that has a country."""
    facts = (
        Star.from_data_dir(spark, data_dir).labelled(TIME).filter("country IS NOT NULL")
    )
    predictions = valuation.estimate_luxury_probability(
        facts, F.col("luxury_label") == LUXURY, _is_holdout()
    )
    return predictions.select(FACT_KEY, "is_luxury", "is_holdout", "luxury_probability")


def city_market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities across all countries into four market tiers by unit price and property size."""
    return tiers.assign_tiers(
        tiers.compute_city_features(Star.from_data_dir(spark, data_dir).matched(CITY))
    )


def _is_holdout() -> Column:
    return F.col(FACT_KEY) % HOLDOUT_MODULUS == 0
