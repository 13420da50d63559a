"""Helpers for configuring a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An import generates more classes than the default codegen cache holds; each batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    local_cores: int | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session, in local mode if ``local_cores`` is set, else as ``spark-submit`` specifies.

    Results never depend on these settings; any other session works too.
    """
    options = dict(DEFAULTS)
    if local_cores:
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Listing a few thousand local directories is faster than launching a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        }
    options |= config or {}
    return SparkSession.builder.appName("logloom").config(map=options).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, setting: str, value: int | str) -> Iterator[None]:
    """Temporarily override a Spark config. Streams started in the block keep the override."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Exceptions are raised only after all jobs finish, so no job is left writing in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
