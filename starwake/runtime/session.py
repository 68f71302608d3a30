"""Build the CLI's Spark session and run independent Spark actions concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load generates more classes than the default codegen cache holds, and streaming reuses them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_ACTIONS = 16


def build_session(
    name: str = "starwake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with AQE enabled. Master, memory and partition counts are left to spark-submit."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks don't leave the cluster idle.

    Each action is submitted as soon as `actions` yields it. Waits for all to finish, then returns their
    results in order or raises the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
