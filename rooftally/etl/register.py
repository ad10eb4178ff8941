"""Current-state table of UK sales, maintained by applying the register's add, change and delete (CDC) records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftally.functions.text import marker_to_null
from rooftally.operators.dedup import keep_last
from rooftally.plans.concurrency import run_concurrently
from rooftally.plans.storage import join_path
from rooftally.schemas import BRITISH_REGISTER, LONG, ROW_NO, schema
from rooftally.sources.keyed_table import UpsertTable

DELETE_STATUS = "D"

_MERGE_KEY = "transaction_id"
# Row numbers restart at 1 in every delivered file, so records are sequenced by (batch, row_no).
_SEQUENCE_COLUMN = "place"
_STORAGE_SCHEMA = StructType(
    [*BRITISH_REGISTER, *schema(place=schema(batch=LONG, row_no=LONG))]
)


class SalesRegister:
    """Stores the latest record for each transaction under ``path``.

    Deletes are stored as tombstones and filtered out on read, so replaying an older batch does not
    restore a deleted record.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._records = UpsertTable(
            spark,
            join_path(path, "records"),
            _STORAGE_SCHEMA,
            [_MERGE_KEY],
            _SEQUENCE_COLUMN,
        )
        self._quarantine = UpsertTable(
            spark,
            join_path(path, "quarantine"),
            _STORAGE_SCHEMA,
            [_SEQUENCE_COLUMN],
            ROW_NO,
        )

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes. Records without a transaction ID cannot be matched and are quarantined."""
        sequenced_df = changes_df.withColumn(
            _SEQUENCE_COLUMN,
            F.struct(F.lit(batch_id).cast("long").alias("batch"), ROW_NO),
        )
        has_id = marker_to_null(_MERGE_KEY).isNotNull()
        run_concurrently(
            self._spark,
            lambda: self._records.upsert(
                keep_last(sequenced_df.filter(has_id), [_MERGE_KEY], ROW_NO), batch_id
            ),
            lambda: self._quarantine.upsert(sequenced_df.filter(~has_id), batch_id),
        )

    def current(self) -> DataFrame:
        """Return the latest record for each sale, excluding deleted sales."""
        return (
            self._records.read()
            .filter(~F.col("record_status").eqNullSafe(DELETE_STATUS))
            .drop(_SEQUENCE_COLUMN)
        )

    def quarantined(self) -> DataFrame:
        """Return the records quarantined for a missing transaction ID."""
        return self._quarantine.read().drop(_SEQUENCE_COLUMN)
