"""Helpers for the cluster's shared file system, accessed through Spark's Hadoop configuration."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from contextlib import closing
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d+|_temporary$|\.spark-staging-|\w+=")

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()
_owned_paths: set[str] = set()


def join_path(directory: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory contains the ``_SUCCESS`` file that marks a completed Spark write."""
    return exists(spark, join_path(directory, "_SUCCESS"))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_partitioned_by(spark: SparkSession, directory: str, column: str) -> bool:
    """Return whether a table directory is partitioned by ``column``."""
    file_system, pattern = _resolve_hadoop_path(
        spark, join_path(directory, f"{column}=*")
    )
    return bool(file_system.globStatus(pattern))


def require_replaceable(spark: SparkSession, directory: str) -> None:
    """Raise ``FileExistsError`` unless the directory is missing, empty, or holds complete or partial Spark output."""
    if not has_success_marker(spark, directory):
        unexpected_names = [
            name
            for name in list_names(spark, directory)
            if not _SPARK_OUTPUT_PATTERN.match(name)
        ]
        if unexpected_names:
            raise FileExistsError(
                f"{directory} holds {unexpected_names[0]}, which is not earlier output, so it is not replaced"
            )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories, without running a Spark job."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, creating parent directories, without running a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`, or return an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new path that is accessible to all executors for the lifetime of the Spark application.

    All scratch paths share one uniquely named root, which is created on first use under the shared checkpoint
    directory and deleted when the application's JVM exits.
    """
    with _scratch_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        cache_key = spark.sparkContext.applicationId, checkpoint_dir
        if cache_key not in _scratch_roots:
            root = join_path(checkpoint_dir, f"rooftally-{uuid.uuid4().hex}")
            file_system, hadoop_path = _resolve_hadoop_path(spark, root)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _scratch_roots[cache_key] = root
    return unique_path(_scratch_roots[cache_key], prefix)


def unique_path(directory: str, prefix: str) -> str:
    """Return a unique path under ``directory``, registered as owned so that :func:`discard` can delete it."""
    path = join_path(directory, f"{prefix}-{uuid.uuid4().hex}")
    _owned_paths.add(path)
    return path


def claim_if_new(spark: SparkSession, path: str) -> None:
    """Register a path that this process is about to create as owned, unless it already exists."""
    if not exists(spark, path):
        _owned_paths.add(path)


def discard(spark: SparkSession, path: str) -> None:
    """Recursively delete a path owned by this process. Other paths are ignored."""
    if path in _owned_paths:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        _owned_paths.discard(path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    spark_context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write"
        )
    return f"file:{_get_local_temp_dir().name}"


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by the catalog."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rooftally-", ignore_cleanup_errors=True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
