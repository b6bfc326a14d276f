"""Tests for table replacement and refresh, including recovery from interrupted runs."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.orc
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martloom import scratch
from martloom.jobs import flights as flight_jobs
from martloom.session import session_settings
from martloom.sinks import tables
from martloom.sinks.partitions import compare_partitions
from tests.building import flight, make_df, make_source
from tests.comparing import collect_sorted


class SimulatedCrash(Exception):
    pass


def list_input_files(df):
    return {Path(urlparse(file).path) for file in df.inputFiles()}


def crash_before_statement(patch, spark, fragment):
    """Patch ``spark.sql`` to raise ``SimulatedCrash`` before running a statement containing ``fragment``."""
    original_sql = spark.sql

    def run_or_crash(statement, *args):
        if fragment in statement:
            raise SimulatedCrash
        return original_sql(statement, *args)

    patch.setattr(spark, "sql", run_or_crash)


def test_replace_table_overwrites_rows_schema_and_partitions(spark):
    database = scratch.unique_name("missing")
    table = f"{database}.t"
    old_df = make_df(spark, "n int, part string", [(1, "a"), (2, "b")])
    new_df = make_df(spark, "text string, part string", [("x", "b"), ("y", None)])
    tables.replace_table(old_df, table, partition_by=["part"])
    saved_df = tables.replace_table(new_df, table, partition_by=["part"])
    assert collect_sorted(saved_df) == [("x", "b"), ("y", None)]
    assert {f.parent.name for f in list_input_files(saved_df)} == {
        "part=b",
        "part=__HIVE_DEFAULT_PARTITION__",
    }
    assert [entry.name for entry in spark.catalog.listTables(database)] == ["t"]


def test_failed_write_preserves_existing_table(spark, database):
    tables.replace_table(spark.range(3), f"{database}.t")
    failing_df = spark.range(5).select(F.raise_error("stop").cast("int").alias("id"))
    with pytest.raises(PySparkException):
        tables.replace_table(failing_df, f"{database}.t")
    assert spark.table(f"{database}.t").count() == 3
    assert tables.replace_table(spark.range(4), f"{database}.t").count() == 4


@pytest.mark.usefixtures("as_if_large")
def test_skewed_partition_is_written_by_multiple_tasks(spark, database):
    df = spark.range(0, 200_000, 1, 8).withColumn(
        "part", F.when(F.col("id") < 9, "small")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200KB"}
    ):
        saved_df = tables.replace_table(df, f"{database}.t", partition_by=["part"])
    partition_dirs = [file.parent.name for file in list_input_files(saved_df)]
    assert partition_dirs.count("part=small") == 1
    assert partition_dirs.count("part=__HIVE_DEFAULT_PARTITION__") > 2


def test_orc_tables_use_snappy_compression(spark, database):
    saved_df = tables.replace_orc_table(spark.range(3), f"{database}.t")
    assert {
        pyarrow.orc.ORCFile(file).compression for file in list_input_files(saved_df)
    } == {"SNAPPY"}


@pytest.mark.parametrize("fragment", ["__next`", "DROP TABLE", "__next` RENAME"])
def test_interrupted_upsert_recovers_without_data_loss(
    spark, database, monkeypatch, fragment
):
    table = f"{database}.flights"
    flight_jobs.upsert(
        spark, make_source(spark, flights=[flight(1)], flights_v=[flight(2)]), table
    )
    new_source = make_source(spark, flights_v=[flight(1, status=None), flight(3)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_statement(patch, spark, fragment)
        flight_jobs.upsert(spark, new_source, table)
    merged = collect_sorted(
        flight_jobs.upsert(spark, new_source, table),
        "flight_id",
        "status",
        "is_deleted",
    )
    assert merged == [(1, None, False), (2, "Arrived", True), (3, "Arrived", False)]
    assert [entry.name for entry in spark.catalog.listTables(database)] == ["flights"]


def test_compare_partitions_detects_null_position_changes_in_nested_values(spark):
    schema = "part int, s struct<a: string, b: string>, l array<int>"
    existing_df = make_df(
        spark, schema, [(1, {"a": "x"}), (2, None, [1, None]), (3, {"a": "x"}, [])]
    )
    incoming_df = make_df(
        spark, schema, [(1, {"b": "x"}), (2, None, [None, 1]), (3, {"a": "x"}, [])]
    )
    actions = collect_sorted(
        compare_partitions(existing_df, incoming_df, "part"), "part", "action"
    )
    assert actions == [(1, "replaced"), (2, "replaced"), (3, "kept")]


def test_materialize_with_cleanup_removes_intermediate_files(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = scratch.materialize(spark.range(3))
        intermediate_files.extend(list_input_files(intermediate_df))
        return intermediate_df.union(intermediate_df)

    assert scratch.materialize_with_cleanup(spark, build_result, "result").count() == 6
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


@pytest.fixture
def moved_flights(spark):
    undated_flight = flight(4, actual_departure=None)
    existing_flights = [
        flight(1),
        flight(2, leaves=24),
        flight(3, leaves=48),
        undated_flight,
    ]
    incoming_flights = [
        flight(1),
        flight(2, leaves=24, status="Arrived "),
        flight(4, leaves=72),
    ]
    return make_source(spark, flights=existing_flights, flights_v=incoming_flights)


def test_refresh_modifies_only_changed_partitions(spark, database, moved_flights):
    table = f"{database}.flights"
    original_files = list_input_files(
        flight_jobs.publish_by_date(spark, moved_flights, table)
    )
    assert collect_sorted(flight_jobs.refresh_by_date(spark, moved_flights, table)) == [
        (None, 1, 0, "dropped"),
        (dt.date(2016, 9, 13), 1, 1, "kept"),
        (dt.date(2016, 9, 14), 1, 1, "replaced"),
        (dt.date(2016, 9, 15), 1, 0, "dropped"),
        (dt.date(2016, 9, 16), 0, 1, "added"),
    ]
    unchanged_partitions = [
        file.parent.name for file in original_files if file.exists()
    ]
    assert unchanged_partitions == ["date_actual_departure=2016-09-13"]
    columns = moved_flights["flights"].columns
    assert collect_sorted(spark.table(table), *columns) == collect_sorted(
        moved_flights["flights_v"], *columns
    )


def test_interrupted_refresh_completes_on_retry(
    spark, database, monkeypatch, moved_flights
):
    table = f"{database}.flights"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_statement(patch, spark, "DROP IF EXISTS PARTITION")
        flight_jobs.refresh_by_date(spark, moved_flights, table)
    actions = collect_sorted(
        flight_jobs.refresh_by_date(spark, moved_flights, table), "action"
    )
    assert actions == [("dropped",)] * 2 + [("kept",)] * 3
    assert collect_sorted(spark.table(table), "flight_id") == [(1,), (2,), (4,)]


def test_clear_scratch_removes_only_current_run_data(spark, database, monkeypatch):
    other_run_df = scratch.materialize(spark.range(1))
    monkeypatch.setattr(scratch, "_RUN", scratch.unique_name("another_run"))
    current_run_files = list_input_files(scratch.materialize(spark.range(1)))
    current_run_database = scratch.create_scratch_database(spark)
    scratch.clear_scratch(spark)
    assert list(
        map(spark.catalog.databaseExists, (database, current_run_database))
    ) == [True, False]
    assert not any(file.exists() for file in current_run_files)
    assert all(file.exists() for file in list_input_files(other_run_df))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
