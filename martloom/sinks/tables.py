"""Crash-safe replacement of catalog tables.

New rows are written to a staging table while the old table stays readable. Renaming the staging
table to ``<table>__next`` commits the write, and only then is it swapped in for the old table.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from martloom.functions.text import column, quoted
from martloom.operators.columns import SchemaError
from martloom.operators.sizes import is_small, repartition_if_small
from martloom.scratch import unique_name
from martloom.session import run_concurrently

# Options for ORC staging tables: Snappy compression, row indexes, fast encoding, bypass the trash.
ORC_OPTIONS = {
    "orc.compress": "SNAPPY",
    "orc.create.index": "true",
    "orc.encoding.strategy": "SPEED",
    "auto.purge": "true",
}


def quote_identifier(name: str) -> str:
    """Quote each part of a dot-separated catalog identifier for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", {"location": location})


def ensure_table_database(spark: SparkSession, table: str) -> None:
    """Create the database for a qualified table name if it does not exist."""
    database = table.rpartition(".")[0]
    if database and not spark.catalog.databaseExists(quote_identifier(database)):
        create_database(spark, database)


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by partition columns, so each partition is written as a few well-sized files.

    Rebalancing splits a skewed partition, such as the null date, across tasks. It would coalesce a
    small table into one task that writes files serially, so small tables are hash-partitioned.
    """
    if not partition_by:
        return rows
    if is_small(rows):
        return repartition_if_small(rows, *partition_by)
    return rows.hint("rebalance", *partition_by)


def get_partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the partition column names of a catalog table."""
    lines = [
        row.col_name
        for row in spark.sql(f"DESCRIBE TABLE {quote_identifier(table)}").collect()
    ]
    return lines[lines.index("# col_name") + 1 :] if "# col_name" in lines else []


def _swap_in_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(table)}")
    spark.sql(
        f"ALTER TABLE {quote_identifier(table + '__next')} RENAME TO {quote_identifier(table)}"
    )
    # Spark's in-memory catalog moves a renamed table's files but keeps the old partition paths.
    is_in_memory_catalog = (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    if is_in_memory_catalog and get_partition_columns(spark, table):
        spark.sql(f"REPAIR TABLE {quote_identifier(table)} SYNC PARTITIONS")


def recover_interrupted_replace(spark: SparkSession, table: str) -> bool:
    """Complete any interrupted table swap and return whether the table exists.

    A job that reads a table in order to replace it must call this first.
    """
    if spark.catalog.tableExists(quote_identifier(table + "__next")):
        _swap_in_table(spark, table)
    return spark.catalog.tableExists(quote_identifier(table))


def _drop_orphaned_staging_tables(spark: SparkSession, table: str) -> None:
    """Drop uncommitted staging tables left by interrupted replacements."""
    database, separator, name = table.rpartition(".")
    in_clause = f"IN {quote_identifier(database)}" if database else ""
    for row in spark.sql(f"SHOW TABLES {in_clause} LIKE '*__staging_*'").collect():
        if re.fullmatch(
            re.escape(name.lower()) + "__staging_[0-9a-f]{16}", row.tableName
        ):
            spark.sql(
                f"DROP TABLE IF EXISTS {quote_identifier(database + separator + row.tableName)}"
            )


def replace_table(
    rows: DataFrame,
    table: str,
    *,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace a table's data and schema and return the new table. ``rows`` may read the old one."""
    spark = rows.sparkSession
    ensure_table_database(spark, table)
    recover_interrupted_replace(spark, table)
    _drop_orphaned_staging_tables(spark, table)
    staging_table = quote_identifier(unique_name(table + "__staging"))
    writer = rebalance_for_write(rows, partition_by).write.format(file_format)
    writer.options(**(options or {})).partitionBy(*partition_by).saveAsTable(
        staging_table
    )
    spark.sql(
        f"ALTER TABLE {staging_table} RENAME TO {quote_identifier(table + '__next')}"
    )
    _swap_in_table(spark, table)
    return spark.table(quote_identifier(table))


def replace_tables(
    spark: SparkSession, rows_by_table: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Replace several tables concurrently and return the new tables in input order."""
    for table in rows_by_table:
        ensure_table_database(spark, table)
    return run_concurrently(
        spark, lambda table: replace_table(rows_by_table[table], table), rows_by_table
    )


def replace_orc_table(rows: DataFrame, table: str) -> DataFrame:
    """Replace a table, writing it as ORC with ``ORC_OPTIONS``."""
    return replace_table(rows, table, file_format="orc", options=ORC_OPTIONS)


def get_or_create_table(
    spark: SparkSession, table: str, schema: StructType
) -> DataFrame:
    """Return a table, first creating it empty with ``schema`` if it does not exist."""
    ensure_table_database(spark, table)
    if not recover_interrupted_replace(spark, table):
        spark.catalog.createTable(
            quote_identifier(table), source="parquet", schema=schema.toNullable()
        )
    return spark.table(quote_identifier(table))


def ensure_table_layout(
    empty_df: DataFrame, table: str, partition_by: Sequence[str]
) -> None:
    """Create the table if missing. Raise ``SchemaError`` if its schema or partitioning differs."""
    spark = empty_df.sparkSession
    ensure_table_database(spark, table)
    if not recover_interrupted_replace(spark, table):
        empty_df.write.format("parquet").partitionBy(*partition_by).saveAsTable(
            quote_identifier(table)
        )
    actual_layout = spark.table(quote_identifier(table)).dtypes, get_partition_columns(
        spark, table
    )
    if actual_layout != (empty_df.dtypes, list(partition_by)):
        expected_layout = (
            f"{empty_df.schema.simpleString()} partitioned by {', '.join(partition_by)}"
        )
        raise SchemaError(f"{table} exists, but it is not a table of {expected_layout}")


def _is_additive_change(new: DataType, old: DataType) -> bool:
    if isinstance(new, StructType) and isinstance(old, StructType):
        return all(
            f.name in new.names
            and _is_additive_change(new[f.name].dataType, f.dataType)
            for f in old
        )
    if isinstance(new, ArrayType) and isinstance(old, ArrayType):
        return _is_additive_change(new.elementType, old.elementType)
    return new == old


def try_evolve_schema(spark: SparkSession, table: str, schema: StructType) -> bool:
    """Apply ``schema`` to a Parquet table if the change is additive, and return whether it was.

    Fields may be added at any depth. No files are rewritten, since missing fields are read as null.
    """
    current_schema = spark.table(quote_identifier(table)).schema
    partition_cols = get_partition_columns(spark, table)
    if not _is_additive_change(schema, current_schema):
        return False
    # ALTER TABLE can only add top-level columns to Parquet tables, so update the catalog directly.
    data_schema = StructType(
        [field for field in schema.toNullable() if field.name not in partition_cols]
    )
    table_info = spark.catalog.getTable(quote_identifier(table))
    jvm_session = spark._jsparkSession
    catalog = jvm_session.sharedState().externalCatalog()
    catalog.alterTableDataSchema(
        table_info.database,
        table_info.name,
        jvm_session.parseDataType(data_schema.json()),
    )
    spark.catalog.refreshTable(quote_identifier(table))
    return True


def append_to_table(rows: DataFrame, table: str) -> DataFrame:
    """Append rows to a table, matching columns by name, and return the updated table."""
    spark = rows.sparkSession
    aligned = rows.select(*map(column, spark.table(quote_identifier(table)).columns))
    rebalanced = rebalance_for_write(aligned, get_partition_columns(spark, table))
    rebalanced.write.insertInto(quote_identifier(table))
    return spark.table(quote_identifier(table))
