"""Incremental updates to partitioned tables that rewrite only the changed partitions."""

import threading
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.fingerprint import to_lossless_json, multiset_fingerprint
from martloom.functions.text import column, quoted
from martloom.operators.ranking import latest_per_key
from martloom.scratch import materialize
from martloom.session import session_settings
from martloom.sinks.tables import (
    rebalance_for_write,
    get_partition_columns,
    recover_interrupted_replace,
    replace_table,
    quote_identifier,
)

_NESTED_TYPES = ("struct", "array", "map", "variant")
# insertInto reads its overwrite mode only from the session. Without this lock, another thread
# could restore the mode too early, turning a dynamic overwrite into a full table overwrite.
_OVERWRITE_MODE_LOCK = threading.Lock()


def compare_partitions(
    existing: DataFrame, desired: DataFrame, partition_col: str
) -> DataFrame:
    """Return each partition's row counts and ``action``: added, dropped, kept or replaced.

    Partitions are compared by fingerprint, so each side is read once and only aggregates are
    shuffled.
    """
    fingerprint_cols = [
        (
            to_lossless_json(column(name))
            if dtype.startswith(_NESTED_TYPES)
            else column(name)
        )
        for name, dtype in existing.dtypes
    ]

    def summarize_partitions(rows: DataFrame, side: str) -> DataFrame:
        # Wrap the join key in a struct so that null partition values match.
        return rows.groupBy(F.struct(column(partition_col)).alias("key")).agg(
            F.count("*").alias(f"rows_{side}"),
            multiset_fingerprint(*fingerprint_cols).alias(side),
        )

    rows_before = F.zeroifnull("rows_before")
    rows_after = F.zeroifnull("rows_after")
    action = (
        F.when(rows_before == 0, "added")
        .when(rows_after == 0, "dropped")
        .when((rows_before == rows_after) & (F.col("before") == F.col("after")), "kept")
        .otherwise("replaced")
    )
    return (
        summarize_partitions(existing, "before")
        .join(summarize_partitions(desired, "after"), "key", "full")
        .select(
            "key.*",
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            action.alias("action"),
        )
    )


def _get_single_partition_column(spark: SparkSession, table: str) -> str:
    partitions = get_partition_columns(spark, table)
    if len(partitions) != 1:
        raise ValueError(
            f"{table} must have exactly one partition column, not {partitions}"
        )
    return partitions[0]


def filter_partitions(
    rows: DataFrame, partition_col: str, values: Collection
) -> DataFrame:
    """Filter to the given partition values, which may include null. Other partitions are pruned."""
    predicate = column(partition_col).isin(
        [value for value in values if value is not None]
    )
    return rows.filter(
        predicate | column(partition_col).isNull() if None in values else predicate
    )


def overwrite_partitions(rows: DataFrame, table: str) -> None:
    """Overwrite only the partitions present in ``rows``. Columns are matched by position."""
    dynamic_overwrite = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    with _OVERWRITE_MODE_LOCK, session_settings(rows.sparkSession, dynamic_overwrite):
        rows.write.insertInto(quote_identifier(table), overwrite=True)


def drop_partitions(partitions: DataFrame, table: str) -> None:
    """Drop the partitions listed in a single-column DataFrame, using one statement."""
    params = {f"value{i}": row[0] for i, row in enumerate(partitions.collect())}
    partition_specs = ", ".join(
        f"PARTITION ({quoted(partitions.columns[0])} = :{name})" for name in params
    )
    if params:
        partitions.sparkSession.sql(
            f"ALTER TABLE {quote_identifier(table)} DROP IF EXISTS {partition_specs}",
            params,
        )


def finish_rewrite(spark: SparkSession, table: str) -> None:
    """Apply any pending partition overwrites staged in ``<table>__redo``, then drop that table."""
    redo_table = f"{table}__redo"
    if recover_interrupted_replace(spark, redo_table):
        rows = rebalance_for_write(
            spark.table(quote_identifier(redo_table)),
            get_partition_columns(spark, table),
        )
        overwrite_partitions(rows, table)
        spark.sql(f"DROP TABLE {quote_identifier(redo_table)}")


def upsert_partitions(
    changes: DataFrame, table: str, keys: Sequence[str], version: Sequence[str] = ()
) -> None:
    """Upsert ``changes`` by key, keeping any existing row that has a higher ``version``.

    A key must never move between partitions. Only affected partitions are rewritten, and their
    merged rows are fully staged before the overwrite, so an interruption loses no data.
    """
    spark = changes.sparkSession
    finish_rewrite(spark, table)
    partition_col = _get_single_partition_column(spark, table)
    affected_partitions = [
        row[0] for row in changes.select(column(partition_col)).distinct().collect()
    ]
    if not affected_partitions:
        return
    existing = filter_partitions(
        spark.table(quote_identifier(table)), partition_col, affected_partitions
    )
    if version:
        merged = latest_per_key(existing.unionByName(changes), keys, version)
    else:
        join_condition = [existing[key].eqNullSafe(changes[key]) for key in keys]
        merged = existing.join(changes, join_condition, "left_anti").unionByName(
            changes
        )
    replace_table(merged, f"{table}__redo")
    finish_rewrite(spark, table)


def refresh_partitions(desired: DataFrame, table: str) -> DataFrame:
    """Sync a table with one partition column to ``desired`` and return a per-partition report.

    Unchanged partitions are not rewritten. The diff is computed against the table's current
    contents, so a rerun after an interruption applies only the remaining changes.
    """
    spark = desired.sparkSession
    partition_col = _get_single_partition_column(spark, table)
    existing = spark.table(quote_identifier(table))
    desired = desired.select(
        *(column(field.name).cast(field.dataType) for field in existing.schema)
    )
    report = materialize(
        compare_partitions(existing, desired, partition_col), "partition_report"
    )

    def select_partitions(*actions: str) -> DataFrame:
        return report.filter(F.col("action").isin(*actions)).select(
            column(partition_col)
        )

    if partitions_to_write := [
        row[0] for row in select_partitions("added", "replaced").collect()
    ]:
        rows = filter_partitions(desired, partition_col, partitions_to_write)
        overwrite_partitions(rebalance_for_write(rows, [partition_col]), table)
    drop_partitions(select_partitions("dropped"), table)
    return report
