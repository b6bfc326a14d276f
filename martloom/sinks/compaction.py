"""Compaction of the small files that repeated loads leave in a partitioned table.

Spark overwrites a partition by deleting its old files first. Affected rows are therefore backed up
to ``<table>__compacting``, so the next run can restore them after an interruption.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.fingerprint import to_lossless_json
from martloom.functions.text import column
from martloom.operators.ordered import OrderedGroups, sum_before
from martloom.operators.skew import lookup_join
from martloom.scratch import materialize, materialize_and_measure
from martloom.sinks.partitions import filter_partitions, overwrite_partitions
from martloom.sinks.tables import (
    get_partition_columns,
    recover_interrupted_replace,
    replace_table,
    quote_identifier,
)

_BUCKETS_PER_FILE = 2**20


def _list_data_files(
    spark: SparkSession, table: str, partitions: Sequence[str]
) -> DataFrame:
    """List each data ``file`` with its ``part`` and ``bytes``, without reading any column data."""
    return (
        spark.table(quote_identifier(table))
        .select(
            F.struct(*map(column, partitions)).alias("part"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("bytes"),
        )
        .distinct()
    )


def _restore_from_backup(spark: SparkSession, table: str, copy: str) -> None:
    """Restore rows lost in an interrupted run from ``copy``, preserving any rows loaded since."""
    spark.sql(f"REPAIR TABLE {quote_identifier(table)} SYNC PARTITIONS")
    row_json = to_lossless_json(F.col("row")).alias("text")
    row_count = F.count("*").alias("saved")
    current_counts = (
        spark.table(quote_identifier(table))
        .select(F.struct("*").alias("row"))
        .groupBy(row_json)
        .count()
    )
    backup_counts = (
        spark.table(quote_identifier(copy))
        .groupBy(row_json)
        .agg(row_count, F.first("row").alias("row"))
    )
    joined = backup_counts.join(current_counts, "text", "left")
    missing_count = (F.col("saved") - F.zeroifnull("count")).cast("int")
    missing_rows = materialize(
        joined.select(F.inline(F.array_repeat("row", missing_count))), "lost"
    )
    missing_rows.write.insertInto(quote_identifier(table))


def _rewrite_partitions(
    file_offsets: DataFrame, table: str, copy: str, target_bytes: int, tasks: int
) -> None:
    """Rewrite partitions into files of about ``target_bytes``, split by cumulative byte offset."""
    rows = file_offsets.sparkSession.table(quote_identifier(table))
    partition_keys = file_offsets.select("part.*").distinct()
    for name, values in zip(
        partition_keys.columns, zip(*partition_keys.collect(), strict=True), strict=True
    ):
        rows = filter_partitions(rows, name, set(values))
    rows = rows.select(
        F.struct("*").alias("row"),
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("serial"),
    )
    offset_fraction = (
        F.pmod(F.hash("serial"), F.lit(_BUCKETS_PER_FILE)) / _BUCKETS_PER_FILE
    )
    output_file_index = F.floor(
        (F.col("start") + offset_fraction * F.col("bytes")) / target_bytes
    )
    # Assign a partition's output files to consecutive tasks, so no two are merged into one file.
    task_id = (
        F.pmod(F.hash("part") + output_file_index, F.lit(tasks))
        .cast("int")
        .alias("task")
    )
    backup = replace_table(
        rows.join(file_offsets, "file").select("row", "start", "serial", task_id), copy
    )
    sort_keys = [
        *(F.col("row")[name] for name in partition_keys.columns),
        "start",
        "serial",
    ]
    repartitioned = backup.repartitionById(tasks, F.col("task")).sortWithinPartitions(
        *sort_keys
    )
    overwrite_partitions(repartitioned.select("row.*"), table)


def compact_table(
    spark: SparkSession, table: str, target_bytes: int = 128 * 2**20
) -> DataFrame:
    """Compact only the partitions that have more files than their size requires.

    Row contents are unchanged. Concurrent writes to the table are not safe. Returns one row per
    partition with ``files_before`` and ``files_after``.
    """
    partition_cols = get_partition_columns(spark, table)
    backup_table = f"{table}__compacting"
    if not partition_cols:
        raise ValueError(f"{table} is not partitioned")
    if recover_interrupted_replace(spark, backup_table):
        _restore_from_backup(spark, table, backup_table)
    files = materialize(_list_data_files(spark, table, partition_cols), "files")
    needs_compaction = F.col("files_before") > F.col("quota")
    target_file_count = F.ceil(F.sum("bytes") / target_bytes).alias("quota")
    counts_before, metrics = materialize_and_measure(
        files.groupBy("part").agg(
            F.count("*").alias("files_before"), target_file_count
        ),
        "quotas",
        files=F.sum(F.when(needs_compaction, F.col("quota"))),
    )
    if metrics["files"]:
        files_to_compact = lookup_join(
            files, counts_before.filter(needs_compaction), "part", "left_semi"
        )
        file_offsets = OrderedGroups.of(files_to_compact, ["part"], ["file"]).scan(
            start=sum_before(F.col("bytes"))
        )
        _rewrite_partitions(
            materialize(file_offsets.rows(), "pieces"),
            table,
            backup_table,
            target_bytes,
            metrics["files"],
        )
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(backup_table)}")
    counts_after = (
        _list_data_files(spark, table, partition_cols)
        .groupBy("part")
        .agg(F.count("*").alias("files_after"))
    )
    report = counts_before.join(counts_after, "part").select(
        "part.*", "files_before", "files_after"
    )
    return materialize(report, "compaction")
