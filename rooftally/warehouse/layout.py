"""Star schema definition: dimensions, table schemas and constraints.

A layout maps table names to schemas, with dimensions before the fact table. The first column of each table is
its primary key, and any other column named after another table's primary key is a foreign key to that table.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql.types import BooleanType, StructType, TimestampNTZType

from rooftally.schemas import DATE, DOUBLE, INT, LONG, MEASURES, TEXT, schema

Layout = Mapping[str, StructType]


class Dimension(NamedTuple):
    """A dimension table with its surrogate key and natural key columns.

    ``grows`` marks a high-cardinality dimension that scales with the number of listings, so it is not worth
    trying to hold in memory.
    """

    table: str
    key: str
    natural_key: tuple[str, ...]
    grows: bool = False


CITY = Dimension("dim_city", "city_id", ("city", "country"))
NEIGHBORHOOD = Dimension(
    "dim_neighborhood", "neighborhood_id", ("neighborhood", "city_id"), grows=True
)
PROPERTY_TYPE = Dimension("dim_property_type", "property_type_id", ("property_type",))
SOURCE = Dimension("dim_source", "source_id", ("source",))
TIME = Dimension("dim_time", "time_id", ("scraping_date",))
SEGMENT = Dimension("dim_luxury_segment", "luxury_segment_id", ("luxury_label",))
DIMENSIONS = (CITY, NEIGHBORHOOD, PROPERTY_TYPE, SOURCE, TIME, SEGMENT)

FACT_TABLE = "fact_properties"
FACT_KEY = "fact_id"


def _fact_schema(
    dimensions: tuple[Dimension, ...], measures: tuple[str, ...]
) -> StructType:
    return schema(
        fact_id=LONG,
        **{dimension.key: LONG for dimension in dimensions},
        source_record_id=TEXT,
        load_timestamp=TimestampNTZType(),
        **dict.fromkeys(measures, DOUBLE),
    )


# Layout of a warehouse populated by earlier loads: five dimensions and no segments.
BASE_LAYOUT: Layout = {
    CITY.table: schema(city_id=LONG, city=TEXT, country=TEXT),
    NEIGHBORHOOD.table: schema(neighborhood_id=LONG, neighborhood=TEXT, city_id=LONG),
    PROPERTY_TYPE.table: schema(property_type_id=LONG, property_type=TEXT),
    SOURCE.table: schema(source_id=LONG, source=TEXT),
    TIME.table: schema(time_id=LONG, scraping_date=DATE),
    FACT_TABLE: _fact_schema(
        (CITY, NEIGHBORHOOD, PROPERTY_TYPE, SOURCE, TIME), MEASURES
    ),
}

# Layout built by the batch job: adds calendar attributes, a segment dimension and a luxury threshold on each fact.
SEGMENTED_LAYOUT: Layout = {
    **{
        dimension.table: BASE_LAYOUT[dimension.table]
        for dimension in (CITY, NEIGHBORHOOD, PROPERTY_TYPE, SOURCE)
    },
    TIME.table: schema(
        time_id=LONG,
        scraping_date=DATE,
        year=INT,
        quarter=INT,
        month=INT,
        day=INT,
        day_name=TEXT,
        is_weekend=BooleanType(),
    ),
    SEGMENT.table: schema(luxury_segment_id=LONG, luxury_label=TEXT),
    FACT_TABLE: _fact_schema(DIMENSIONS, (*MEASURES, "luxury_threshold_country")),
}

# All other columns are NOT NULL.
NULLABLE_COLUMNS = frozenset({"bedrooms", "bathrooms"})

# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    "city": 150,
    "country": 100,
    "neighborhood": 150,
    "property_type": 100,
    "source": 150,
    "day_name": 20,
    "luxury_label": 50,
    "source_record_id": 150,
}


def get_dimensions(layout: Layout) -> list[Dimension]:
    """Return the dimensions present in a layout."""
    return [dimension for dimension in DIMENSIONS if dimension.table in layout]


def get_primary_keys(layout: Layout) -> dict[str, str]:
    """Map each table to its primary key column."""
    return {table: table_schema.names[0] for table, table_schema in layout.items()}


def get_foreign_keys(layout: Layout, table: str) -> dict[str, str]:
    """Map each foreign key column of a table to the table it references."""
    parent_tables = {key: parent for parent, key in get_primary_keys(layout).items()}
    return {
        column: parent_tables[column]
        for column in layout[table].names[1:]
        if column in parent_tables
    }
