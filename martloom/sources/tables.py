"""Resolve and read a plan's input tables.

A *source* is either a directory containing ``<table>.parquet`` for each table, or a mapping from
table name to a DataFrame or a qualified catalog table name.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, TimestampNTZType

from martloom.sources.schemas import SCHEMAS

Source = str | Mapping[str, DataFrame | str]

TABLE_NAMES = (*SCHEMAS, "companies")


def _parquet_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    if not isinstance(source, Mapping):
        return spark.read.parquet(_parquet_path(source, name))
    table = source[name]
    return spark.table(table) if isinstance(table, str) else table


def _cast_column(field: StructField, target_type: DataType) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        # A plain cast would interpret the timestamp in the session time zone instead of UTC.
        column = F.concat(column.cast("string"), F.lit("Z"))
    return column.cast(target_type)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its declared types, so amounts are exact and timestamps are instants."""
    if name not in SCHEMAS:
        return read_raw_table(spark, source, name)
    if not isinstance(source, Mapping):
        return spark.read.schema(SCHEMAS[name]).parquet(_parquet_path(source, name))
    df = read_raw_table(spark, source, name)
    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(SCHEMAS[name])
    }
    casts = {
        field.name: _cast_column(field, declared_types[field.name])
        for field in df.schema
        if field.dataType != declared_types.get(field.name, field.dataType)
    }
    return df.withColumns(casts) if casts else df


def catalog_source(database: str, prefix: str = "") -> dict[str, str]:
    """Build a source that maps each table to the catalog table ``<database>.<prefix><table>``."""
    return {name: f"{database}.{prefix}{name}" for name in TABLE_NAMES}


def register_external_tables(
    spark: SparkSession, data_dir: str, database: str, table_names: Iterable[str]
) -> dict[str, str]:
    """Register Parquet data as external tables in an existing database, without copying it."""
    tables = {name: f"{database}.{name}" for name in table_names}
    for name, qualified_name in tables.items():
        schema = StructType.fromDDL(SCHEMAS[name]) if name in SCHEMAS else None
        path = _resolve_absolute_path(spark, _parquet_path(data_dir, name))
        spark.catalog.createTable(qualified_name, path, "parquet", schema)
    return tables


def _resolve_absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path so the catalog doesn't resolve it against the database location."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return str(
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(
            hadoop_path
        )
    )
