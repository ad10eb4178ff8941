"""Streaming source for a landing directory of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rooftally.plans.storage import join_path


@dataclass(frozen=True)
class Arrivals:
    """Input directory and trigger settings for a file stream.

    With an ``interval`` such as ``"1 minute"``, the job runs indefinitely. Without one, it processes the
    available files, ``files_per_batch`` at a time, and stops; a restart resumes from the checkpoint.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the input directory as a streaming DataFrame with the given schema."""
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )

    def start(self, writer: DataStreamWriter, base_dir: str) -> StreamingQuery:
        """Start a streaming query that checkpoints to ``<base_dir>/checkpoint``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", join_path(base_dir, "checkpoint"))
            .trigger(**trigger)
            .start()
        )
