"""Read the Parquet tables in a data directory using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftally import schemas
from rooftally.plans.storage import join_path
from rooftally.warehouse.layout import SEGMENTED_LAYOUT, BASE_LAYOUT

# Maps each table of the existing warehouse to its name in the data directory.
STORED_TABLE_NAMES = {
    "dim_city": "dw_city",
    "dim_neighborhood": "dw_neighborhood",
    "dim_property_type": "dw_property_type",
    "dim_source": "dw_source",
    "dim_time": "dw_time",
    "fact_properties": "dw_facts",
}

# Tables that the segmented warehouse adds to or overrides in the mapping above.
SEGMENTED_TABLE_NAMES = {
    "dim_luxury_segment": "seg_segments",
    "fact_properties": "seg_facts",
}

TABLE_SCHEMAS = {
    "es_houses": schemas.SPANISH_ADS,
    "uk_transfers": schemas.BRITISH_REGISTER,
    "nl_houses": schemas.DUTCH_ADS,
    "price_index": schemas.PRICE_INDEX,
    "listings": schemas.LISTINGS,
    "audit_logs": schemas.COLLECTED_LOGS,
    **{
        stored_name: BASE_LAYOUT[table]
        for table, stored_name in STORED_TABLE_NAMES.items()
    },
    **{
        stored_name: SEGMENTED_LAYOUT[table]
        for table, stored_name in SEGMENTED_TABLE_NAMES.items()
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
