"""Append-only audit log of the input and output row counts of every pipeline step."""

from __future__ import annotations

import threading
import uuid
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from rooftally.plans.staging import append, create_local_df
from rooftally.plans.storage import exists, join_path
from rooftally.schemas import INT, LONG, TEXT, schema

AUDIT_LOG_SCHEMA = schema(
    run_id=TEXT,
    step_no=INT,
    logged_at=TimestampNTZType(),
    phase=TEXT,
    source=TEXT,
    input_rows=LONG,
    output_rows=LONG,
    discarded_rows=LONG,
    flagged_values=LONG,
    reason=TEXT,
)


class Phase(StrEnum):
    """Audit log phase codes, in pipeline execution order. The values match those used in existing logs."""

    EXTRACT = "EXTRACT"
    MERGE = "MERGE_RAW"
    BLANKS = "T03_BLANCOS"
    DUPLICATES = "T01_DUPLICADOS"
    NULLS = "T02_NULOS"
    TYPES = "T04_TIPOS"
    DATES = "T05_FECHAS"
    TEXT = "T06_TEXTO"
    RANGES = "T07_RANGOS"
    OUTLIERS = "T08_OUTLIERS"
    LUXURY = "LUXURY_SEGMENT"
    PSEUDONYMS = "T09_SEUDONIMIZACION"
    SOURCES = "T10_VALIDACION_REFERENCIAL"
    SAVE = "SAVE_PROCESSED"
    DIMENSION = "DIMENSION"
    FACT = "FACT"
    LOAD = "LOAD_SQL"
    FAILED = "FAILED"


class AuditLog:
    """Per-run reader and writer for a Parquet table of audit entries.

    Entries are buffered until :meth:`flush`, which writes them to a new subdirectory. Existing entries
    are never rewritten, so concurrent runs can safely share a log.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self._entries: list[tuple] = []
        self._flushed = 0
        self._lock = threading.Lock()

    def record(
        self,
        phase: Phase,
        source: str,
        input_rows: int | None,
        output_rows: int | None,
        reason: str,
        discarded_rows: int = 0,
        flagged_values: int | None = None,
    ) -> None:
        """Buffer an entry for a completed step. ``flagged_values`` counts values flagged without dropping rows."""
        now = datetime.now(UTC).replace(tzinfo=None)
        counts = input_rows, output_rows, discarded_rows, flagged_values
        with self._lock:
            self._entries.append(
                (
                    self.run_id,
                    len(self._entries) + 1,
                    now,
                    phase.value,
                    source,
                    *counts,
                    reason,
                )
            )

    def flush(self) -> None:
        """Append the entries recorded since the last flush, creating the log if it does not exist."""
        with self._lock:
            if pending := self._entries[self._flushed :]:
                batch_dir = join_path(
                    self.path, f"{self.run_id}-{self._flushed + 1:03d}"
                )
                append(
                    create_local_df(self.spark, pending, AUDIT_LOG_SCHEMA).coalesce(1),
                    batch_dir,
                )
                self._flushed = len(self._entries)

    def read(self) -> DataFrame:
        """Read the flushed entries of all runs."""
        if not exists(self.spark, self.path):
            return create_local_df(self.spark, [], AUDIT_LOG_SCHEMA)
        return self.spark.read.schema(AUDIT_LOG_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_this_run(self) -> DataFrame:
        """Read the flushed entries of the current run."""
        return self.read().filter(F.col("run_id") == self.run_id)
