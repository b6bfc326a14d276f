import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from martloom.sinks import compaction
from martloom.sinks.compaction import compact_table
from tests.comparing import collect_sorted
from tests.test_sinks import SimulatedCrash


def load(spark, table, partition, ids, num_files, file_format="parquet"):
    payload = F.sha2((F.col("id") - F.col("id") % 2).cast("string"), 512)
    df = spark.range(ids.start, ids.stop, 1, num_files).select(
        payload.alias("text"),
        F.create_map(F.lit("k"), F.lit(None).cast("int")).alias("nested"),
        F.lit(partition).cast("string").alias("part"),
        F.lit(1).alias("sub"),
    )
    df.write.format(file_format).mode("append").partitionBy("part", "sub").saveAsTable(
        table
    )


def sizes(spark, table, partition):
    files = (
        file
        for file in spark.table(table).inputFiles()
        if f"/part={partition}/" in file
    )
    return {file: os.path.getsize(urlparse(file).path) for file in files}


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_rewrites_only_partitions_exceeding_target_file_count(
    spark, database, file_format
):
    table, target_bytes = f"{database}.t", 50_000
    large_batches = [("big", range(6000), 1), ("big", range(6000, 6900), 12)]
    for partition, ids, num_files in [
        *large_batches,
        (None, range(9), 3),
        ("ok", range(9), 1),
    ]:
        load(spark, table, partition, ids, num_files, file_format)
    original_rows = collect_sorted(spark.table(table))
    untouched_files = sizes(spark, table, "ok")
    target_file_count = -(-sum(sizes(spark, table, "big").values()) // target_bytes)
    report = collect_sorted(
        compact_table(spark, table, target_bytes), "part", "files_before", "files_after"
    )
    assert report == [(None, 3, 1), ("big", 13, target_file_count), ("ok", 1, 1)]
    assert max(sizes(spark, table, "big").values()) <= 2 * target_bytes
    assert (collect_sorted(spark.table(table)), sizes(spark, table, "ok")) == (
        original_rows,
        untouched_files,
    )


def test_recovers_from_crash_during_overwrite_without_loss_or_duplicates(
    spark, database, monkeypatch
):
    table = f"{database}.t"
    for partition in "ab":
        load(spark, table, partition, range(10), 3)
    original_rows = collect_sorted(spark.table(table))

    def drop_partition_and_crash(*_):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (part = 'a', sub = 1)")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(compaction, "overwrite_partitions", drop_partition_and_crash)
        compact_table(spark, table)
    load(spark, table, "a", range(50, 51), 1)
    appended_rows = collect_sorted(spark.table(table).filter("part = 'a'"))
    assert collect_sorted(compact_table(spark, table), "files_after") == [(1,), (1,)]
    assert collect_sorted(spark.table(table)) == sorted(original_rows + appended_rows)
    assert [entry.name for entry in spark.catalog.listTables(database)] == ["t"]
