"""Helpers for materializing intermediate results for reuse and joining them back.

Large results are written as Parquet to the shared scratch directory, where they survive executor loss. Small
ones are embedded in the query plan as local relations. Size is always measured, never assumed, and only a
result measured as small gets a broadcast hint.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import Context, ContextVar
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from rooftally.plans.storage import discard, require_replaceable, scratch_path
from rooftally.schemas import columns_of_type

# Limits for collecting a result to the driver: row count, total bytes, and bytes per string value.
MAX_LOCAL_ROWS = 50_000
MAX_LOCAL_BYTES = 16 << 20
MAX_LOCAL_TEXT_SIZE = 2 << 10

# A Parquet file can be split across tasks only at row group boundaries.
_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 256 << 10

# Overwrite all partitions and write a _SUCCESS marker, regardless of the cluster's defaults.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Zstandard compresses listings much better than Spark's default codec.
_COMPACT_CODEC = "zstd"

_stage_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_known_small_dfs: WeakSet[DataFrame] = WeakSet()
_temporary: ContextVar[list[DataFrame]] = ContextVar("temporary_stages")


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table, overwriting any previous version, and return the written table."""
    require_replaceable(df.sparkSession, path)
    writer = df.write.partitionBy(*partition_by).options(**_STATIC_OVERWRITE_OPTIONS)
    writer.parquet(path, mode="overwrite", compression=_COMPACT_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to a Parquet table.

    Hadoop's output committer commits all completed task files under its application attempt ID, including
    those left by an earlier killed job. A random attempt ID keeps this write from committing them.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )
    writer.partitionBy(*partition_by).parquet(path, mode="append")


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to shared scratch storage. ``compact`` trades CPU for disk space."""
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path, compression=_COMPACT_CODEC if compact else None)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _stage_paths[staged_df] = path
    _temporary.get([]).append(staged_df)
    return staged_df


def release_stages(*staged_dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for staged_df in staged_dfs:
        if path := _stage_paths.pop(staged_df, None):
            discard(staged_df.sparkSession, path)


@contextmanager
def temporary_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the results materialized in a ``with`` block on exit, except those passed to the yielded function."""
    parent_stages = _temporary.get([])
    current_stages = []

    def retain(staged_df: DataFrame) -> DataFrame:
        if staged_df in current_stages:
            current_stages.remove(staged_df)
            parent_stages.append(staged_df)
        return staged_df

    token = _temporary.set(current_stages)
    try:
        yield retain
    finally:
        _temporary.reset(token)
        release_stages(*current_stages)


def compute_long_lived(compute: Callable[[], DataFrame]) -> DataFrame:
    """Run ``compute`` in a fresh context, so that no enclosing :func:`temporary_stages` releases its result."""
    return Context().run(compute)


def repartition_if_underutilized(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before expensive per-row work if too few input splits would leave most cores idle."""
    input_bytes = _estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_tasks = max(len(df.inputFiles()), 1 + input_bytes // _ROW_GROUP_BYTES)
    target_partitions = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(target_partitions, key)
        if target_partitions >= 4 * estimated_tasks
        else df
    )


def has_few_rows(df: DataFrame) -> bool:
    """Return whether a materialized table, which is cheap to count, has at most ``MAX_LOCAL_ROWS`` rows."""
    return df.count() <= MAX_LOCAL_ROWS


def has_small_input(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within ``MAX_LOCAL_BYTES``, without running a Spark job."""
    return _estimate_input_bytes(df) <= MAX_LOCAL_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is within the session's broadcast threshold, without running a Spark job."""
    return (
        _estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds the row or byte limits.

    The check fetches a bounded amount of data: at most one row over the limit, and no oversized strings.
    """
    string_cols = columns_of_type(df.schema, StringType)
    is_oversized = " OR ".join(
        [
            "false",
            *(
                f"octet_length(`{name}`) > {MAX_LOCAL_TEXT_SIZE}"
                for name in string_cols
            ),
        ]
    )
    masked_cols = {
        name: F.expr(f"if({is_oversized}, '', `{name}`)") for name in string_cols
    }
    masked_df = df.withColumns({**masked_cols, "_overlong": F.expr(is_oversized)})
    arrow_table = masked_df.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > MAX_LOCAL_ROWS
        or arrow_table.nbytes > MAX_LOCAL_BYTES
        or pc.any(arrow_table["_overlong"]).as_py()
    ):
        return None
    return arrow_table.drop_columns("_overlong")


def localize_if_small(df: DataFrame) -> DataFrame | None:
    """Collect ``df`` into a local relation, or return None if it is too large."""
    arrow_table = collect_if_small(df)
    if arrow_table is None:
        return None
    local_df = df.sparkSession.createDataFrame(arrow_table, df.schema)
    _known_small_dfs.add(local_df)
    return local_df


def pin(df: DataFrame) -> DataFrame:
    """Compute a likely small result once: as a local relation if it is small, otherwise in scratch storage.

    Collecting is wasted work if the result turns out to be large, so it is collected directly only when the
    input is small. Otherwise it is materialized first, and the size check runs on the materialized copy.
    """
    if df in _known_small_dfs:
        return df
    if df in _stage_paths:
        return localize_if_small(df) or df
    if has_small_input(df):
        return localize_if_small(df) or materialize(df)
    staged_df = materialize(df)
    if local_df := localize_if_small(staged_df):
        release_stages(staged_df)
    return local_df or staged_df


def broadcast_if_small(pinned_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the result of :func:`pin` if it passed the size check."""
    return F.broadcast(pinned_df) if pinned_df.isLocal() else pinned_df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, using null-safe equality.

    Unless the lookup table is known to be small, Spark picks the join strategy and broadcasts it only if its
    files are below the session's threshold. Otherwise both sides are shuffled and adaptive query execution
    splits skewed partitions, which requires ``lookup_df`` to be materialized, not aggregated in the same plan.
    With no join keys, ``lookup_df`` has at most one row, and its values are added as literals.
    """
    if not keys:
        row = lookup_df.first()
        literal_cols = {
            field.name: F.lit(row and row[field.name]).cast(field.dataType)
            for field in lookup_df.schema
        }
        return df.withColumns(literal_cols).where(
            F.lit(row is not None or how == "left")
        )
    renamed_df = broadcast_if_small(lookup_df).withColumnsRenamed(
        {key: f"_match_{key}" for key in keys}
    )
    join_condition = F.expr(" AND ".join(f"`{key}` <=> `_match_{key}`" for key in keys))
    return df.join(renamed_df, join_condition, how).drop(
        *(f"_match_{key}" for key in keys)
    )


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``metrics`` and a ``rows`` count during the next write of ``df``.

    Apply it after the last shuffle. Spark counts each task of the final stage exactly once, even if it is
    retried, but makes no such guarantee for earlier stages.
    """
    observation = Observation()
    aggregates = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    return df.observe(observation, *aggregates), observation


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
