"""Pearson correlations using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.missing import nullify_non_finite

_PEARSON_SQL = """
    CASE
        WHEN min(low[a]) = max(high[a]) OR min(low[b]) = max(high[b]) OR count(low) = 0 THEN NULL
        WHEN a = b THEN 1D
        ELSE try_divide(
            sum(products[a][b]) - sum(sums[a]) * sum(sums[b]) / sum(n),
            sqrt(sum(products[a][a]) - sum(sums[a]) * sum(sums[a]) / sum(n))
                * sqrt(sum(products[b][b]) - sum(sums[b]) * sum(sums[b]) / sum(n))
        )
    END
"""


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], means: Sequence[float] | None = None
) -> DataFrame:
    """Return ``n_pairs`` and ``correlation`` (null if either column is constant) for each ordered column pair.

    Rows are pre-aggregated by null pattern, and each pair then combines the partial sums in which both of
    its columns are non-null. Values are mean-centred first for numerical stability, which costs an extra
    scan unless ``means`` is provided.
    """
    names = [f"_{index}" for index in range(len(columns))]
    values = nullify_non_finite(
        df.selectExpr(*(f"CAST(`{column}` AS DOUBLE)" for column in columns)).toDF(
            *names
        )
    )
    means = (
        means
        or values.selectExpr(*(f"coalesce(avg({name}), 0D)" for name in names)).first()
    )
    centred = values.select(
        *(
            (F.col(name) - mean).alias(name)
            for name, mean in zip(names, means, strict=True)
        )
    )

    def build_array_sql(template: str) -> str:
        return "array(" + ", ".join(template.format(name) for name in names) + ")"

    products = ", ".join(build_array_sql(f"sum({name} * {{}})") for name in names)
    partial_sums = centred.groupBy(
        *(F.expr(f"{name} IS NULL AS {name}_missing") for name in names)
    ).agg(
        F.expr("count(*) AS n"),
        F.expr(f"{build_array_sql('sum({})')} AS sums"),
        F.expr(f"{build_array_sql('min({})')} AS low"),
        F.expr(f"{build_array_sql('max({})')} AS high"),
        F.expr(f"array({products}) AS products"),
    )
    # Append an all-null row so that pairs with no complete observations still appear in the output.
    padded = partial_sums.unionByName(
        df.sparkSession.range(1).select(), allowMissingColumns=True
    )
    column_names = F.lit(list(columns))
    return (
        padded.select("*", F.posexplode(column_names).alias("a", "column_a"))
        .select("*", F.posexplode(column_names).alias("b", "column_b"))
        .filter("products[a][b] IS NOT NULL OR n IS NULL")
        .groupBy("column_a", "column_b", "a", "b")
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_pairs"),
            F.expr(_PEARSON_SQL).alias("correlation"),
        )
        .select(
            "column_a",
            "column_b",
            "n_pairs",
            _clamp_correlation(F.col("correlation")).alias("correlation"),
        )
    )


def _clamp_correlation(coefficient: Column) -> Column:
    return F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(coefficient)
