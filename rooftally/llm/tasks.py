"""Helpers for running this package's array code in Spark tasks on size-bounded chunks and shards."""

from __future__ import annotations

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rooftally.llm.arrays import iter_slices_by_size
from rooftally.llm.texts import CHUNK_BYTES, text_or_empty
from rooftally.plans.staging import broadcast_if_small, materialize, pin
from rooftally.plans.storage import scratch_path, write_bytes
from rooftally.session import session_settings

MIN_SHARD_BYTES = 8 << 20
MAX_SHARD_BYTES = 128 << 20

# Each pair of shards exchanges one packed row. Within the limits above, shard size grows with the square root of
# the corpus size, so each such row covers this many bytes of text and the per-row overhead stays small.
_BYTES_PER_SHARD_PAIR = 512

# Duplicates of one row may fill this fraction of a shard before they are distributed round-robin across all shards.
_MAX_REPEATED_SHARE = 0.25

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_prepared_app_ids: set[str] = set()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless the session already configures it."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(8 * CHUNK_BYTES))
    with _prepare_lock:
        if spark.sparkContext.applicationId in _prepared_app_ids:
            return
        package_dir = Path(__file__).resolve().parents[1]
        # A package imported from an archive was shipped with --py-files and is already on the executors.
        if package_dir.is_dir():
            path = scratch_path(spark, "package") + ".zip"
            write_bytes(spark, path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(path)
        _prepared_app_ids.add(spark.sparkContext.applicationId)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage, where it survives executor loss, and clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def apply_in_chunks(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF to chunks of rows whose total size is about ``chunk_size``.

    Size is measured on the first column: in bytes for text, and in elements for lists.
    """

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch.flatten()
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(arguments[0].type)
                else pc.binary_length
            )
            for rows in iter_slices_by_size(
                length_fn(arguments[0]).fill_null(0).to_numpy(), chunk_size
            ):
                yield function(*(argument[rows] for argument in arguments))

    prepare_workers(spark)
    return F.arrow_udf(apply_to_batches, result_type)(
        F.struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )


def row_key() -> Column:
    """Return a hash of ``doc_id`` and ``text`` that distinguishes documents with null or duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


@dataclass(frozen=True)
class Shards:
    """Documents hash-partitioned into shards that each fit in one task's memory.

    The hash includes the id, so duplicate texts and documents from the same source are spread across all shards,
    and the assignment is deterministic under task retries. Heavily duplicated rows are distributed round-robin.
    """

    docs: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> Shards:
        """Shard a corpus according to its size. Rows have ``shard``, ``doc_id``, ``row_key`` and ``text``."""
        spark = docs.sparkSession
        prepare_workers(spark)
        rows = docs.select(
            F.col("doc_id").cast("long"),
            row_key().alias("row_key"),
            text_or_empty().alias("text"),
        )
        row_bytes = F.octet_length("text") + 32
        key_sizes = rows.groupBy("row_key").agg(
            F.sum(row_bytes).alias("size"),
            (F.sum(row_bytes) - F.max(row_bytes)).alias("repeated"),
        )
        total_bytes, max_duplicate_bytes = key_sizes.agg(
            F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("repeated"))
        ).first()
        shard_bytes = min(
            max(math.isqrt(total_bytes * _BYTES_PER_SHARD_PAIR), MIN_SHARD_BYTES),
            MAX_SHARD_BYTES,
        )
        min_shards = min(
            spark.sparkContext.defaultParallelism, 2 + 4 * total_bytes // CHUNK_BYTES
        )
        n_shards = max(math.ceil(total_bytes / shard_bytes), min_shards)
        sharded = rows.withColumn(
            "shard", F.pmod("row_key", F.lit(n_shards)).cast("int")
        )
        if max_duplicate_bytes > (skew_threshold := _MAX_REPEATED_SHARE * shard_bytes):
            sharded = _rebalance_duplicates(
                sharded,
                key_sizes.where(F.col("repeated") > skew_threshold).select("row_key"),
                n_shards,
            )
        return cls(sharded, n_shards)

    def group(self, rows: DataFrame, column: str = "shard") -> GroupedData:
        """Group ``rows`` by ``column``, one partition per value. Values must be in ``range(self.count)``."""
        return rows.repartitionById(self.count, column).groupBy(column)

    def apply(
        self, function: Callable[[pa.Table], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        """Apply ``function`` to the documents of each shard."""
        return self.group(self.docs).applyInArrow(function, from_arrow_schema(schema))

    def apply_with(
        self,
        rows: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup the documents with ``rows`` on ``shard`` and apply ``function`` to each pair of groups."""
        return (
            self.group(self.docs)
            .cogroup(self.group(rows))
            .applyInArrow(function, from_arrow_schema(schema))
        )


def _rebalance_duplicates(
    sharded: DataFrame, keys: DataFrame, n_shards: int
) -> DataFrame:
    """Spread the duplicate rows of the skewed row keys in ``keys`` evenly across shards.

    These rows are indistinguishable, so they are counted map-side and each shard's share is regenerated from the count.
    """
    keys = broadcast_if_small(pin(keys))
    duplicate_counts = stage(
        sharded.join(keys, "row_key", "left_semi")
        .groupBy(*sharded.columns)
        .agg(F.count("*").alias("copies"))
    )
    rebalanced = (
        duplicate_counts.selectExpr(
            "*", f"explode(sequence(0, least(copies, {n_shards}) - 1)) AS turn"
        )
        .withColumn("shard", F.expr(f"int((shard + turn) % {n_shards})"))
        .repartitionById(n_shards, "shard")
        .selectExpr("*", f"explode(sequence(turn, copies - 1, {n_shards})) AS copy")
    )
    return sharded.join(keys, "row_key", "left_anti").unionByName(
        rebalanced.select(*sharded.columns)
    )


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
