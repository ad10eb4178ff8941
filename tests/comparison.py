"""Compare Spark and DuckDB results on column names, types and rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rooftally.sources.tables import TABLE_SCHEMAS


def read_table(data_dir: str | Path, name: str) -> pd.DataFrame:
    """Read a table from a data directory with pandas, bypassing Spark."""
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame matches the result of running ``sql`` in DuckDB over the data directory."""
    with connect_duckdb(data_dir) as connection:
        expected_table = connection.sql(sql).to_arrow_table()
    actual_table = actual_df.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert_same_rows(_to_rows(actual_table), _to_rows(expected_table))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists contain the same rows in any order, tolerating floating-point summation error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted
