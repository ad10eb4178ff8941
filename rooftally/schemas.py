"""Schemas and column groups for the raw feeds, listings and audit logs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
DATE = DateType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of_type(table_schema: StructType, *types: type[DataType]) -> list[str]:
    """Return the names of the columns whose data type is one of ``types``."""
    return [field.name for field in table_schema if isinstance(field.dataType, types)]


def _raw_feed_schema(*columns: str) -> StructType:
    return schema(row_no=LONG, **dict.fromkeys(columns, TEXT))


# A record's row number in the input. It is unique, defines input order and is metadata rather than source data.
ROW_NO = "row_no"

SPANISH_ADS = _raw_feed_schema(
    "source_file",
    "house_id",
    "loc_city",
    "loc_neigh",
    "loc_district",
    "loc_zone",
    "house_type",
    "price",
    "m2_real",
    "room_num",
    "bath_num",
    "floor",
    "obtention_date",
    "ad_description",
)
BRITISH_REGISTER = _raw_feed_schema(
    "transaction_id",
    "price_gbp",
    "transfer_date",
    "property_type",
    "old_new",
    "duration",
    "town_city",
    "district",
    "county",
    "ppd_category",
    "record_status",
)
DUTCH_ADS = _raw_feed_schema(
    "city", "house_type", "price", "living_space_m2", "rooms", "toilet", "floors"
)
PRICE_INDEX = schema(country=TEXT, year=INT, quarter=TEXT, house_price_index=DOUBLE)
COLLECTED_LOGS = schema(log_id=LONG, body=TEXT)

LISTINGS = schema(
    row_no=LONG,
    property_id=TEXT,
    source=TEXT,
    country=TEXT,
    city=TEXT,
    neighborhood=TEXT,
    property_type=TEXT,
    price_eur=DOUBLE,
    area_m2=DOUBLE,
    price_per_m2=DOUBLE,
    bedrooms=DOUBLE,
    bathrooms=DOUBLE,
    floor=DOUBLE,
    listing_url=TEXT,
    scraping_date=DATE,
)
LISTING_KEY = ("source", "property_id")
CLEAN_LISTINGS = StructType(
    [
        *LISTINGS,
        *schema(
            luxury_threshold_country=DOUBLE,
            luxury_segment=BooleanType(),
            luxury_label=TEXT,
        ),
    ]
)

TEXT_COLUMNS = tuple(columns_of_type(LISTINGS, StringType))
NUMERIC_COLUMNS = tuple(columns_of_type(LISTINGS, DoubleType))
CATEGORY_COLUMNS = ("source", "country", "city", "neighborhood", "property_type")
MEASURES = ("price_eur", "area_m2", "bedrooms", "bathrooms", "price_per_m2")
SKEWED_MEASURES = ("price_eur", "area_m2", "price_per_m2")
