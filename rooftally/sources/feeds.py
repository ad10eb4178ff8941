"""Readers for the national feeds and staged listings, from Parquet tables or raw CSV files.

A ``.parquet`` file or a directory of them is read as Parquet; any other path is read as CSV. In both cases
the result has the feed's declared schema, with ``row_no`` giving the record order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftally.functions.dates import parse_date
from rooftally.functions.listings import parse_province
from rooftally.functions.numbers import parse_number
from rooftally.operators.sampling import sample_fixed_size
from rooftally.schemas import (
    BRITISH_REGISTER,
    DUTCH_ADS,
    LISTINGS,
    NUMERIC_COLUMNS,
    PRICE_INDEX,
    ROW_NO,
    SPANISH_ADS,
)
from rooftally.sources.csv_files import (
    SOURCE_FILE,
    read_csv,
    read_csv_inferring_types,
    read_csv_by_header,
    read_csv_by_position,
)
from rooftally.sources.tables import table_path

PROVINCE_FILE_PATTERN = "houses_*.csv"

# Mapping from Dutch CSV headers to schema column names.
DUTCH_HEADERS = {
    "City": "city",
    "House type": "house_type",
    "Price": "price",
    "Living space size (m2)": "living_space_m2",
    "Rooms": "rooms",
    "Toilet": "toilet",
    "Floors": "floors",
}


@dataclass(frozen=True)
class RawFeeds:
    """Input paths for one run of the batch job.

    The full UK register is used unless ``uk_sample`` sets the size of a deterministic sample.
    """

    spain: str
    uk: str
    netherlands: str
    price_index: str
    uk_sample: int | None = None

    @classmethod
    def in_data_dir(cls, data_dir: str) -> RawFeeds:
        """Create a config for feeds stored as Parquet tables in ``data_dir``."""
        return cls(
            *(
                table_path(data_dir, name)
                for name in ("es_houses", "uk_transfers", "nl_houses", "price_index")
            )
        )


def read_province_files(
    spark: SparkSession, path: str, stored_row_no: bool = False
) -> DataFrame:
    """Read all ``houses_*.csv`` files under ``path`` into one DataFrame, with each row's source file and ``province``.

    ``row_no`` is assigned by file name and then record order, or read from the files if ``stored_row_no`` is set.
    """
    data_columns = [
        name for name in SPANISH_ADS.names if name not in (ROW_NO, SOURCE_FILE)
    ]
    if stored_row_no:
        ads_df = read_csv_by_header(
            spark, path, [ROW_NO, *data_columns], "price", PROVINCE_FILE_PATTERN
        )
    else:
        ads_df = read_csv_by_header(
            spark,
            path,
            data_columns,
            "price",
            PROVINCE_FILE_PATTERN,
            number_as=ROW_NO,
            by_name=True,
        )
    return ads_df.select(
        F.col(ROW_NO).cast("long"),
        SOURCE_FILE,
        parse_province(F.col(SOURCE_FILE)).alias("province"),
        *data_columns,
    )


def read_spanish_ads(spark: SparkSession, path: str) -> DataFrame:
    """Read Spanish ads from Parquet or from a directory of per-province CSV files."""
    if _is_parquet_table(spark, path):
        return _read_table(spark, path, SPANISH_ADS)
    return read_province_files(spark, path).drop("province")


def read_british_register(
    spark: SparkSession, path: str, sample: int | None = None
) -> DataFrame:
    """Read the UK register, or a ``sample`` of its records, from Parquet or from CSV with positional columns."""
    if _is_parquet_table(spark, path):
        register_df = _read_table(spark, path, BRITISH_REGISTER)
    else:
        register_df = read_csv_by_position(
            spark, path, BRITISH_REGISTER[1:], number_as=ROW_NO
        )
    return (
        register_df
        if sample is None
        else sample_fixed_size(register_df, sample, ROW_NO)
    )


def read_dutch_ads(spark: SparkSession, path: str) -> DataFrame:
    """Read Dutch ads from Parquet or from CSV with the feed's original headers."""
    if _is_parquet_table(spark, path):
        return _read_table(spark, path, DUTCH_ADS)
    ads_df = read_csv_by_header(
        spark, path, list(DUTCH_HEADERS), "Price", number_as=ROW_NO
    )
    return ads_df.withColumnsRenamed(DUTCH_HEADERS).select(*DUTCH_ADS.names)


def read_price_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarterly house price index from Parquet or CSV."""
    return (
        _read_table(spark, path, PRICE_INDEX)
        if _is_parquet_table(spark, path)
        else read_csv(spark, path, PRICE_INDEX)
    )


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read canonical listings from Parquet or CSV.

    For CSV, the stored ``row_no`` is kept if it is non-null and unique. Otherwise, such as when extracts of
    several feeds share a directory, the records are renumbered in file order.
    """
    if _is_parquet_table(spark, path):
        return _read_table(spark, path, LISTINGS)
    raw_df = read_csv_by_header(
        spark, path, LISTINGS.names, "price_eur", number_as="_record"
    )
    stored_row_no = F.col(ROW_NO).try_cast("long")
    is_unique = raw_df.agg(F.count_distinct(stored_row_no) == F.count("*")).first()[0]
    typed_columns = {
        ROW_NO: stored_row_no if is_unique else F.col("_record"),
        "scraping_date": parse_date(F.col("scraping_date")),
        **{name: parse_number(F.col(name)) for name in NUMERIC_COLUMNS},
    }
    return raw_df.withColumns(typed_columns).select(*LISTINGS.names)


def read_table_or_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet or CSV data, inferring the schema."""
    return (
        spark.read.parquet(path)
        if _is_parquet_table(spark, path)
        else read_csv_inferring_types(spark, path)
    )


def _read_table(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, failing if one is missing. A read schema would fill it with nulls."""
    cast_exprs = (
        f"CAST({field.name} AS {field.dataType.simpleString()})"
        for field in table_schema
    )
    return spark.read.parquet(path).selectExpr(*cast_exprs)


def _is_parquet_table(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    return (
        not spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.parquet")
        .select("path")
        .isEmpty()
    )
