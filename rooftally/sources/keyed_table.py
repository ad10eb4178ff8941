"""A Parquet table that supports upserts by key in numbered batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftally.operators.dedup import keep_last
from rooftally.plans.staging import (
    create_local_df,
    materialize,
    store,
    temporary_stages,
)
from rooftally.plans.storage import (
    claim_if_new,
    discard,
    has_success_marker,
    join_path,
    list_names,
)

# Maximum number of changed keys to broadcast, as 8-byte hashes.
MAX_BROADCAST_CHANGES = 4_000_000

_CHANGES, _SNAPSHOT = "changes", "snapshot"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``version`` for each key across all batches.

    Each batch writes only its own rows to its own directory, so the cost of an upsert scales with the batch
    rather than the table. Every ``snapshot_every`` batches a full snapshot is written instead, which bounds
    the number of directories a reader has to merge. A directory is committed once Spark writes its success
    marker, so a partially written batch is invisible to readers and can safely be retried.

    Directories older than the last ``retained_snapshots`` snapshots are deleted if this process wrote them. Those
    written by earlier processes are left for the table owner to clean up, and are listed by :meth:`expired`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    version: str
    snapshot_every: int = 16
    retained_snapshots: int = 2

    def __post_init__(self) -> None:
        if self.retained_snapshots < 1:
            raise ValueError("the latest snapshot must be retained")

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Upsert a batch with at most one row per key. New batches must have increasing batch numbers."""
        batch_prefix = f"{batch:012d}"
        names = list_names(self.spark, self.path)
        if (
            names
            and batch_prefix < names[-1]
            and not any(name.startswith(batch_prefix) for name in names)
        ):
            raise ValueError(
                f"batch {batch} is new, but {self.path} already holds {names[-1]}"
            )

        previous_dirs = self._live_folders(
            [name for name in names if name < batch_prefix]
        )
        is_snapshot = len(previous_dirs) >= self.snapshot_every
        batch_dir = join_path(
            self.path, f"{batch_prefix}-{_SNAPSHOT if is_snapshot else _CHANGES}"
        )
        claim_if_new(self.spark, batch_dir)
        rows = rows.select(*self.schema.names)
        with temporary_stages():
            store(
                self._merged(previous_dirs, materialize(rows)) if is_snapshot else rows,
                batch_dir,
            )
        for expired_dir in self.expired():
            discard(self.spark, expired_dir)

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        batch_dirs = self._live_folders(list_names(self.spark, self.path))
        return (
            self._scan(batch_dirs)
            if len(batch_dirs) < 2
            else self._merged(batch_dirs[1:], self._scan(batch_dirs[:1]))
        )

    def expired(self) -> list[str]:
        """List the batch directories that are older than all retained snapshots."""
        batch_dirs = [
            join_path(self.path, name) for name in list_names(self.spark, self.path)
        ]
        snapshot_dirs = [
            path
            for path in batch_dirs
            if path.endswith(_SNAPSHOT) and has_success_marker(self.spark, path)
        ]
        if len(snapshot_dirs) < self.retained_snapshots:
            return []
        return [
            path
            for path in batch_dirs
            if path < snapshot_dirs[-self.retained_snapshots]
        ]

    def _merged(self, batch_dirs: Sequence[str], latest_df: DataFrame) -> DataFrame:
        """Merge ``latest_df`` and the newer batches into the oldest. Small change sets shuffle only affected rows."""
        base_df = self._scan(batch_dirs[-1:])
        changes_df = self._scan(batch_dirs[:-1]).unionByName(latest_df)
        if changes_df.count() > MAX_BROADCAST_CHANGES:
            return keep_last(base_df.unionByName(changes_df), self.keys, self.version)
        changed_keys_df = F.broadcast(
            changes_df.select(F.xxhash64(*self.keys).alias("_touched"))
        )
        join_condition = F.xxhash64(*self.keys) == F.col("_touched")
        affected_df = base_df.join(
            changed_keys_df, join_condition, "left_semi"
        ).unionByName(changes_df)
        return base_df.join(changed_keys_df, join_condition, "left_anti").unionByName(
            keep_last(affected_df, self.keys, self.version)
        )

    def _live_folders(self, names: Sequence[str]) -> list[str]:
        committed_dirs = []
        for name in reversed(names):
            batch_dir = join_path(self.path, name)
            if has_success_marker(self.spark, batch_dir):
                committed_dirs.append(batch_dir)
                if name.endswith(_SNAPSHOT):
                    break
        return committed_dirs

    def _scan(self, batch_dirs: Sequence[str]) -> DataFrame:
        if not batch_dirs:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*batch_dirs)
