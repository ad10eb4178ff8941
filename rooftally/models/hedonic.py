"""Per-country least-squares regression of log price on log area, bedrooms and bathrooms.

The fit needs only means and covariances, which a single aggregation computes for all countries. Each
country's 3x3 system of normal equations is then solved with column expressions.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# a = log area, r = bedrooms ("rooms"), b = bathrooms, p = log price.
_VARIABLES = {
    "a": "ln(area_m2)",
    "r": "bedrooms",
    "b": "bathrooms",
    "p": "ln(price_eur)",
}

# If the determinant of their correlation matrix is below this, the regressors are collinear up to rounding error.
_MIN_DETERMINANT = 1e-11


def fit_hedonic_prices(facts: DataFrame) -> DataFrame:
    """Return each country's valid row count, four coefficients and R². Estimates are null if underdetermined."""
    valid_facts = facts.dropna(subset=["country", "bedrooms", "bathrooms"]).filter(
        "price_eur > 0 AND area_m2 > 0"
    )
    moments = (
        valid_facts.selectExpr(
            "country",
            *(f"{expression} AS {name}" for name, expression in _VARIABLES.items()),
        )
        .groupBy("country")
        .agg(
            F.count("*").alias("n_values"),
            *(F.expr(f"avg({x}) AS mean_{x}") for x in _VARIABLES),
            *(F.expr(f"min({x}) < max({x}) AS varies_{x}") for x in _VARIABLES),
            *(
                F.expr(f"covar_pop({x}, {y}) AS {x}{y}")
                for x, y in combinations_with_replacement(_VARIABLES, 2)
            ),
        )
    )
    cofactors = moments.selectExpr(
        "*",
        "rr * bb - rb * rb AS c_aa",
        "ab * rb - ar * bb AS c_ar",
        "ar * rb - ab * rr AS c_ab",
        "aa * bb - ab * ab AS c_rr",
        "ar * ab - aa * rb AS c_rb",
        "aa * rr - ar * ar AS c_bb",
    )
    determinant = "aa * c_aa + ar * c_ar + ab * c_ab"
    is_full_rank = f"{determinant} > {_MIN_DETERMINANT} * aa * rr * bb"
    is_solvable = (
        f"n_values > 3 AND varies_a AND varies_r AND varies_b AND {is_full_rank}"
    )
    slopes = cofactors.withColumn(
        "determinant", F.expr(f"if({is_solvable}, {determinant}, NULL)")
    ).selectExpr(
        "*",
        "(c_aa * ap + c_ar * rp + c_ab * bp) / determinant AS coef_log_area",
        "(c_ar * ap + c_rr * rp + c_rb * bp) / determinant AS coef_bedrooms",
        "(c_ab * ap + c_rb * rp + c_bb * bp) / determinant AS coef_bathrooms",
    )
    explained_variance = "coef_log_area * ap + coef_bedrooms * rp + coef_bathrooms * bp"
    return slopes.selectExpr(
        "country",
        "n_values",
        "mean_p - coef_log_area * mean_a - coef_bedrooms * mean_r - coef_bathrooms * mean_b AS intercept",
        "coef_log_area",
        "coef_bedrooms",
        "coef_bathrooms",
        f"if(varies_p, try_divide({explained_variance}, pp), NULL) AS r_squared",
    )
