"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives any executor, so losing one never loses a finished step.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Name prefix for the scratch directory and databases created by this process.
_RUN = f"martloom_{uuid.uuid4().hex[:16]}"
# The run's subdirectory for intermediate results while ``temporary_scratch`` is active.
_TEMP_DIR = ContextVar("temporary_folder")


def unique_name(label: str) -> str:
    """Generate a directory, table or database name that is unique across calls and runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch directory."""
    return f"{get_checkpoint_dir(spark)}/{_TEMP_DIR.get(_RUN)}/{unique_name(label)}"


def scratch_database_name() -> str:
    """Return a unique database name with this run's prefix, so ``clear_scratch`` can find it."""
    return unique_name(_RUN)


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in this run's scratch directory and return its name."""
    name = scratch_database_name()
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :path",
        {"path": scratch_path(spark, "database")},
    )
    return name


def scratch_table(spark: SparkSession, name: str) -> str:
    """Create a scratch database and return a qualified table name in it."""
    return f"{create_scratch_database(spark)}.{name}"


def _delete_scratch_dir(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{get_checkpoint_dir(spark)}/{folder}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write this thread's intermediate results to a temporary directory, deleted on exit."""
    temp_dir = f"{_RUN}/{unique_name('temporary')}"
    token = _TEMP_DIR.set(temp_dir)
    try:
        yield
    finally:
        _TEMP_DIR.reset(token)
        _delete_scratch_dir(spark, temp_dir)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch databases and directory, invalidating DataFrames that read them."""
    for (database,) in spark.sql(f"SHOW DATABASES LIKE '{_RUN}_*'").collect():
        spark.sql(f"DROP DATABASE {database} CASCADE")
    _delete_scratch_dir(spark, _RUN)


def _materialize_at(path: str, rows: DataFrame) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to scratch storage and read it back, truncating its lineage.

    Unlike a plain checkpoint, Parquet supports column pruning and gives accurate size statistics.
    """
    return _materialize_at(scratch_path(rows.sparkSession, label), rows)


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``steps``, then delete the intermediate results it wrote."""
    path = scratch_path(spark, label)
    with temporary_scratch(spark):
        return _materialize_at(path, steps())


def materialize_and_measure(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized = materialize(rows.observe(observation, *metric_exprs), label)
    return materialized, observation.get


def materialize_and_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_and_measure(rows, label, size=F.count("*"))
    return materialized, metrics["size"]
