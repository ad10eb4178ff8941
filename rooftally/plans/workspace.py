"""The output location and run date of a single job run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from rooftally.audit.log import AuditLog
from rooftally.plans.concurrency import run_concurrently_by_key
from rooftally.plans.staging import observe_metrics, store
from rooftally.plans.storage import join_path, scratch_path

# Jobs never derive output values from the system clock, so reruns produce the same rows.
# This default applies when the caller passes no run date; the CLI passes today's date.
DEFAULT_RUN_DATE = date(2025, 1, 15)


class Workspace:
    """An output directory and its audit log. Exiting a ``with`` block flushes the log, even after an error.

    Jobs write to named subdirectories of the root, such as ``raw/spain`` or ``figures/top_cities``, and each
    write overwrites any previous output there. Without a ``root``, output goes to scratch storage and is kept
    for the lifetime of the Spark application.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        run_date: date = DEFAULT_RUN_DATE,
    ) -> None:
        self.spark = spark
        self.root = root or scratch_path(spark, "output")
        self.run_date = run_date
        self.audit = AuditLog(spark, self.path("audit"))
        self.rows_written: dict[tuple[str, ...], int] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error: object) -> None:
        self.audit.flush()

    @property
    def load_time(self) -> datetime:
        """The load timestamp for the run's fact rows: midnight at the start of the run date."""
        return datetime.combine(self.run_date, time.min)

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return join_path(self.root, *parts)

    def store(self, df: DataFrame, *parts: str) -> DataFrame:
        """Write a Parquet table under the root, record its row count in ``rows_written`` and return the written table."""
        observed_df, observation = observe_metrics(df)
        stored_df = store(observed_df, self.path(*parts))
        self.rows_written[parts] = observation.get["rows"]
        return stored_df

    def store_all(
        self, subdir: str, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, each to ``<subdir>/<name>``."""
        return run_concurrently_by_key(
            self.spark,
            builders,
            lambda name: self.store(builders[name](), subdir, name),
        )
