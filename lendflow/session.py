"""Spark session configuration and execution helpers."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it adds a shuffle, and record accurate sizes for skewed
    # blocks above 2,000 partitions, where Spark otherwise records only an average.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and graph iterations repeat their query plans. Generated code is reused only if
    # it all fits in the codegen cache and cloned sessions share one class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Streaming state retains every ID seen, so store it on disk rather than on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("lendflow").config(map=merged).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def submit(
    pool: Executor, spark: SparkSession, action: Callable[..., Any], *args: Any
) -> Future:
    """Submit an action to the pool, propagating this thread's Spark job group and scratch space."""
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(action), *args
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Pickle a self-contained module by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
