"""SparkSession setup with recommended settings, and helpers for running actions concurrently."""

from __future__ import annotations

import atexit
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on AQE to choose broadcasts from runtime statistics and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Boosting checkpoints its intermediate predictions; clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cache generated code for reuse, and skip recording a Python call site for every column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "lapsewatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_local_temp_dir(spark: SparkSession) -> str | None:
    """In local mode, create a temporary directory that is removed at exit. Return None on a cluster."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return None
    temp_dir = tempfile.TemporaryDirectory(
        prefix="lapsewatch-", ignore_cleanup_errors=True, delete=False
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def cache_memory(spark: SparkSession) -> int:
    """Return a conservative estimate of the active executors' total storage memory, in bytes."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    sizes = sorted(executor.totalOnHeapStorageMemory() for executor in executors)
    # On a cluster, the list includes the driver without identifying it, so exclude the largest entry.
    return sum(sizes[:-1] or sizes)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], parallelism: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
