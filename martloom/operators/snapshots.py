"""Diff and merge two snapshots of a table with a unique key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions.text import column

DELETED = "is_deleted"


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one row per changed key, using a null-safe comparison of the columns of ``old``.

    ``change`` is insert, delete or update. For an update, ``changed_columns`` lists the differing
    columns by name. ``old`` and ``new`` hold each side's values, or null for a missing side.
    """
    value_columns = sorted(name for name in old.columns if name != key)
    values = F.struct(*map(column, value_columns))
    before, after = F.col("old"), F.col("new")
    changed_columns = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in value_columns
    ]
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old.select(key, values.alias("old"))
        .join(new.select(key, values.alias("new")), key, "full")
        .filter(~before.eqNullSafe(after))
        .withColumn("change", change_type)
        .withColumn(
            "changed_columns",
            F.when(change_type == "update", F.concat_ws(",", *changed_columns)),
        )
    )


def merge_snapshot(target: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Return the snapshot plus the target rows missing from it, soft-deleted via ``is_deleted``."""
    data_columns = [column(name) for name in target.columns if name != DELETED]
    active_rows = snapshot.select(*data_columns, F.lit(False).alias(DELETED))
    deleted_rows = target.join(snapshot.select(key), key, "left_anti")
    return active_rows.unionByName(
        deleted_rows.select(*data_columns, F.lit(True).alias(DELETED))
    )
