"""Concurrent submission of independent Spark actions, so that small ones do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run the tasks concurrently and return their results in order.

    Tasks inherit the caller's job group and scheduler pool. If one fails, its exception is raised only after
    the others have finished, so no writes are still in progress when the caller handles it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def run_concurrently_by_key(
    spark: SparkSession, keys: Iterable[Key], task: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``task`` concurrently for each key and return the results by key."""
    keys = list(keys)
    return dict(
        zip(
            keys,
            run_concurrently(spark, *(partial(task, key) for key in keys)),
            strict=True,
        )
    )
