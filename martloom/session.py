"""Helpers for creating and configuring a Spark session."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Recommended defaults for the jobs. Results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Static settings that reduce planning time. They can't be changed after the session starts.
_STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "martloom",
    *,
    hive: bool = False,
    settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and spark-submit override the recommended defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.enableHiveSupport() if hive else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = spark.conf.getAll
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in settings:
            if key in previous_settings:
                spark.conf.set(key, previous_settings[key])
            else:
                spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Actions inherit the caller's job group. They share the session and must not change its settings.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
