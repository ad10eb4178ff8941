"""Test row builders with realistic defaults, so tests override only the columns they need."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from rooftally.schemas import LISTINGS
from rooftally.warehouse.layout import FACT_TABLE, BASE_LAYOUT


def listing(row_no: int, **values: object) -> tuple:
    defaults = (
        row_no,
        f"ES_{row_no}",
        "Spanish Housing Dataset",
        "Spain",
        "Zed",
        "Centro",
        "Villa",
    )
    defaults += (
        200_000.0,
        100.0,
        2_000.0,
        3.0,
        2.0,
        1.0,
        "Not available",
        date(2024, 1, 6),
    )
    return _make_row(LISTINGS.names, defaults, values)


def make_fact(fact_id: int, **values: object) -> tuple:
    defaults = (
        fact_id,
        1,
        1,
        1,
        1,
        1,
        f"PROP_{fact_id}",
        datetime(2024, 1, 1),
        200_000.0,
        100.0,
        3.0,
        2.0,
        2_000.0,
    )
    return _make_row(BASE_LAYOUT[FACT_TABLE].names, defaults, values)


def make_sale(
    row_no: int,
    transaction_id: str | None,
    price: str | None = "100000",
    status: str | None = "A",
) -> tuple:
    location = "KING'S LYNN", None, "NORFOLK"
    return (
        row_no,
        transaction_id,
        price,
        "2020-05-01 00:00",
        "F",
        "N",
        "L",
        *location,
        "A",
        status,
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _make_row(
    column_names: list[str], defaults: tuple, values: dict[str, object]
) -> tuple:
    assert set(values) <= set(column_names)
    return tuple((dict(zip(column_names, defaults, strict=True)) | values).values())
