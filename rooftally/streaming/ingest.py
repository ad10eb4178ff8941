"""Stateless, append-only streaming jobs. Spark's file sink commits each micro-batch exactly once."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rooftally.domain import FEEDS
from rooftally.etl.extract import normalize_uk
from rooftally.etl.validate import (
    ACCEPTED,
    OUTCOME_COLUMN,
    QUARANTINED,
    outcome_partition_value,
)
from rooftally.functions.numbers import finite
from rooftally.functions.text import strip, title_case
from rooftally.operators.segments import THRESHOLD_COLUMN
from rooftally.plans.staging import lookup_join
from rooftally.plans.storage import join_path
from rooftally.schemas import BRITISH_REGISTER, DOUBLE, LISTINGS, LONG, TEXT, schema
from rooftally.streaming.arrivals import Arrivals

_ROUTED_RECORDS_SCHEMA = StructType(
    [*LISTINGS, *schema(record=BRITISH_REGISTER, **{OUTCOME_COLUMN: TEXT})]
)
_ALERTS_SCHEMA = schema(
    row_no=LONG,
    property_id=TEXT,
    city=TEXT,
    country=TEXT,
    price_eur=DOUBLE,
    **{THRESHOLD_COLUMN: DOUBLE},
)


@dataclass(frozen=True)
class RegisterIngest:
    """Normalizes incoming UK register records into listings and quarantines those without a valid price.

    Both outputs are partitions of a single table in ``<home>/table``, so the input is read once and every
    record is written to exactly one of them.
    """

    spark: SparkSession
    home: str

    def start(self, source: Arrivals, run_date: date) -> StreamingQuery:
        """Start or resume the stream."""
        records = source.read(self.spark, BRITISH_REGISTER).withColumn(
            "record", F.struct(*BRITISH_REGISTER.names)
        )
        is_valid = F.expr("(price_eur > 0 AND price_per_m2 > 0) IS TRUE")
        routed = normalize_uk(records, run_date, keep=["record"]).withColumns(
            {
                "record": F.when(~is_valid, F.col("record")),
                OUTCOME_COLUMN: outcome_partition_value(is_valid),
            }
        )
        writer = (
            routed.writeStream.format("parquet")
            .partitionBy(OUTCOME_COLUMN)
            .option("path", self._table)
        )
        return source.start(writer, self.home)

    def read(self) -> DataFrame:
        """Read the listings accepted so far."""
        return self._with_outcome(ACCEPTED).select(*LISTINGS.names)

    def quarantined(self) -> DataFrame:
        """Read the records quarantined so far, in their raw form."""
        return self._with_outcome(QUARANTINED).select("record.*")

    @property
    def _table(self) -> str:
        return join_path(self.home, "table")

    def _with_outcome(self, outcome: str) -> DataFrame:
        return (
            self.spark.read.schema(_ROUTED_RECORDS_SCHEMA)
            .parquet(self._table)
            .filter(F.col(OUTCOME_COLUMN) == outcome)
        )


@dataclass(frozen=True)
class LuxuryAlerts:
    """Appends incoming listings priced at or above their country's luxury threshold to ``<home>/table``."""

    spark: SparkSession
    home: str

    def start(self, source: Arrivals, thresholds: DataFrame) -> StreamingQuery:
        """Start or resume the stream. The thresholds are static and are not updated by incoming rows."""
        country = title_case(F.col("country"), [feed.country for feed in FEEDS])
        listings = source.read(self.spark, LISTINGS).withColumn(
            "country", strip(F.col("country"))
        )
        joined = lookup_join(
            listings.withColumn("country", country), thresholds, ["country"], "inner"
        )
        alerts = joined.filter(
            finite(F.col("price_eur")) >= F.col(THRESHOLD_COLUMN)
        ).select(*_ALERTS_SCHEMA.names)
        return source.start(
            alerts.writeStream.format("parquet").option("path", self._table), self.home
        )

    def read(self) -> DataFrame:
        """Read the alerts written so far."""
        return self.spark.read.schema(_ALERTS_SCHEMA).parquet(self._table)

    @property
    def _table(self) -> str:
        return join_path(self.home, "table")
