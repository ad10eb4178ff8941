"""Stateful streaming jobs that maintain aggregate tables.

Listings can arrive years late and must still be counted, so there is no watermark and state is never evicted.
The aggregations are order-independent, so the result does not depend on arrival order. Each micro-batch
upserts only the keys that changed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rooftally.functions.numbers import finite
from rooftally.functions.text import strip_to_null
from rooftally.operators.dedup import keep_first
from rooftally.plans.storage import join_path
from rooftally.schemas import (
    DATE,
    DOUBLE,
    LISTING_KEY,
    LISTINGS,
    LONG,
    ROW_NO,
    TEXT,
    schema,
)
from rooftally.session import session_settings
from rooftally.sources.keyed_table import UpsertTable
from rooftally.streaming.arrivals import Arrivals

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RunningAggregate(ABC):
    """Base class for a running aggregate over all ingested listings, stored in ``<home>/table``."""

    schema: StructType
    keys: Sequence[str]
    # Used as the version column: a key's row count increases with every update, so the highest is the latest.
    row_count: str

    def __init__(self, spark: SparkSession, home: str) -> None:
        self.spark = spark
        self.home = home
        self._table = UpsertTable(
            spark, join_path(home, "table"), self.schema, self.keys, self.row_count
        )

    @abstractmethod
    def aggregate(self, listings: DataFrame) -> DataFrame:
        """Aggregate the listings. Must support both streaming and batch DataFrames."""

    def start(self, source: Arrivals) -> StreamingQuery:
        """Start or resume the stream, using the RocksDB state store unless the session configures another."""
        writer = self.aggregate(
            source.read(self.spark, LISTINGS)
        ).writeStream.outputMode("update")
        defaults = {
            name: value
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        with session_settings(self.spark, defaults):
            return source.start(writer.foreachBatch(self._table.upsert), self.home)

    def read(self) -> DataFrame:
        """Read the aggregate table as of the latest micro-batch."""
        return self._table.read()


class UniqueListings(RunningAggregate):
    """Deduplicates listings, keeping the first row in input order with its occurrence count and last-seen date."""

    schema = schema(
        source=TEXT,
        property_id=TEXT,
        row_no=LONG,
        city=TEXT,
        price_eur=DOUBLE,
        scraping_date=DATE,
        sightings=LONG,
        last_seen=DATE,
    )
    keys = LISTING_KEY
    row_count = "sightings"

    def aggregate(self, listings: DataFrame) -> DataFrame:
        normalized = listings.select(
            *(strip_to_null(F.col(name)).alias(name) for name in self.keys),
            ROW_NO,
            "city",
            finite(F.col("price_eur")).alias("price_eur"),
            "scraping_date",
        )
        return keep_first(
            normalized,
            self.keys,
            ROW_NO,
            sightings=F.count("*"),
            last_seen=F.max("scraping_date"),
        )


class DailyCounts(RunningAggregate):
    """Counts listings and averages their positive prices by date and country."""

    schema = schema(
        scraping_date=DATE, country=TEXT, num_properties=LONG, avg_price=DOUBLE
    )
    keys = ("scraping_date", "country")
    row_count = "num_properties"

    def aggregate(self, listings: DataFrame) -> DataFrame:
        price = F.col("price_eur")
        return (
            listings.filter("scraping_date IS NOT NULL")
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("num_properties"),
                F.avg(F.when(finite(price) > 0, price)).alias("avg_price"),
            )
        )
