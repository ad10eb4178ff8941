"""Validate the constraints declared in the layout, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.stacking import union_all
from rooftally.plans.concurrency import run_concurrently_by_key
from rooftally.plans.staging import create_local_df
from rooftally.schemas import LONG, TEXT, schema
from rooftally.warehouse.layout import (
    FACT_TABLE,
    MAX_LENGTHS,
    NULLABLE_COLUMNS,
    get_foreign_keys,
    get_primary_keys,
)
from rooftally.warehouse.star import Star


class ConstraintError(ValueError):
    """Raised when a batch violates a primary key or NOT NULL constraint."""


def count_violations(star: Star) -> DataFrame:
    """Return one row per declared constraint: ``table_name``, ``column_name``, ``rule`` and ``violations``."""
    table_violations = union_all(
        _count_table_violations(star, table, MAX_LENGTHS) for table in star.layout
    )
    return table_violations.drop("n_rows").unionByName(
        _count_foreign_key_violations(star)
    )


def enforce_constraints(star: Star) -> dict[str, int]:
    """Raise :class:`ConstraintError` on a primary key or NOT NULL violation; return each table's row count.

    Foreign key and max length violations are reported by :func:`count_violations` but do not fail a load.
    """
    spark = star.facts.sparkSession
    checks_by_table = run_concurrently_by_key(
        spark,
        star.layout,
        lambda table: _count_table_violations(star, table, lengths={}).collect(),
    )
    checks = [
        check for table_checks in checks_by_table.values() for check in table_checks
    ]
    errors = [
        f"{table}.{column} breaks {rule} in {count} rows"
        for table, column, rule, count, _ in checks
        if count
    ]
    if errors:
        raise ConstraintError("; ".join(errors))
    return {check.table_name: check.n_rows for check in checks}


def summarize_keys(star: Star) -> DataFrame:
    """Return each table's row count, distinct key count and max key, which are equal if the keys are 1 to N.

    ``price_total`` is a control total for reconciling two loads of the fact table.
    """

    def summarize_table(table: str, key: str) -> DataFrame:
        price_total_sql = "sum(price_eur)" if table == FACT_TABLE else "double(NULL)"
        return _aggregate_key_blocks(
            star.table(table), key, highest=f"max({key})", prices=price_total_sql
        ).selectExpr(
            f"'{table}' AS table_name",
            "coalesce(sum(n_rows), 0) AS n_rows",
            "coalesce(sum(n_keys), 0) AS distinct_keys",
            "coalesce(max(highest), 0) AS max_key",
            "sum(prices) AS price_total",
        )

    return union_all(
        summarize_table(table, key)
        for table, key in get_primary_keys(star.layout).items()
    )


def _aggregate_key_blocks(rows: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Compute ``n_rows``, the distinct key count ``n_keys`` and any ``aggregates`` per block of 64 consecutive keys.

    Each block is a 64-bit bitmap, so an exact distinct count of dense keys shuffles only 1/64 of the rows.
    """
    distinct_keys_sql = (
        f"coalesce(bit_count(bit_or(shiftleft(1L, int({key} & 63)))), 1)"
    )
    agg_exprs = {"n_rows": "count(*)", "n_keys": distinct_keys_sql, **aggregates}
    return rows.groupBy(F.shiftright(key, 6)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def _count_table_violations(
    star: Star, table: str, lengths: Mapping[str, int]
) -> DataFrame:
    """Count violations of all single-table constraints in one scan. Each row includes the table's ``n_rows``."""
    columns = star.layout[table].names
    violation_predicates = {
        **{
            (name, "not_null"): f"{name} IS NULL"
            for name in columns
            if name not in NULLABLE_COLUMNS
        },
        **{
            (name, "max_length"): f"length({name}) > {lengths[name]}"
            for name in columns
            if name in lengths
        },
    }
    count_exprs = {
        f"{column}_{rule}": f"count_if({predicate})"
        for (column, rule), predicate in violation_predicates.items()
    }
    blocks = _aggregate_key_blocks(star.table(table), columns[0], **count_exprs)
    checks_sql = ", ".join(
        f"struct('{column}' AS column_name, '{rule}' AS rule, coalesce(sum({column}_{rule}), 0) AS violations)"
        for column, rule in [(columns[0], "primary_key"), *violation_predicates]
    )
    return (
        blocks.withColumn(f"{columns[0]}_primary_key", F.expr("n_rows - n_keys"))
        .selectExpr(
            f"array({checks_sql}) AS checks", "coalesce(sum(n_rows), 0) AS n_rows"
        )
        .selectExpr(f"'{table}' AS table_name", "inline(checks)", "n_rows")
    )


def _count_foreign_key_violations(star: Star) -> DataFrame:
    """Count foreign key violations. References are pre-aggregated by value so hot keys cannot skew the join."""
    foreign_keys = {
        table: keys
        for table in star.layout
        if (keys := get_foreign_keys(star.layout, table))
    }
    parent_tables = {
        column: parent
        for keys in foreign_keys.values()
        for column, parent in keys.items()
    }
    references = union_all(
        star.table(table)
        .unpivot([], list(keys), "column_name", "value")
        .withColumn("table_name", F.lit(table))
        for table, keys in foreign_keys.items()
    )
    parent_keys = union_all(
        star.table(parent).unpivot([], column, "column_name", "value")
        for column, parent in parent_tables.items()
    )
    reference_counts = (
        references.dropna().groupBy("table_name", "column_name", "value").count()
    )
    zero_counts = [
        (table, column, 0) for table, keys in foreign_keys.items() for column in keys
    ]
    return (
        reference_counts.join(parent_keys, ["column_name", "value"], "left_anti")
        .drop("value")
        .unionByName(
            create_local_df(
                references.sparkSession,
                zero_counts,
                schema(table_name=TEXT, column_name=TEXT, count=LONG),
            )
        )
        .groupBy("table_name", "column_name")
        .agg(F.lit("foreign_key").alias("rule"), F.sum("count").alias("violations"))
    )
