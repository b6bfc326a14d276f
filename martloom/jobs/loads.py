"""Jobs that ingest file-based tables into the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martloom.scratch import (
    create_scratch_database,
    scratch_database_name,
    scratch_path,
    scratch_table,
)
from martloom.sinks.tables import (
    append_to_table,
    create_database,
    get_or_create_table,
    replace_table,
)
from martloom.sources.schemas import SCHEMAS
from martloom.sources.tables import Source, read_table, register_external_tables


def attach_table(
    spark: SparkSession, folder: str, database: str | None = None, name: str = "tickets"
) -> DataFrame:
    """Register a table in ``folder`` as an external table, and read it through the catalog."""
    tables = register_external_tables(
        spark, folder, database or create_scratch_database(spark), [name]
    )
    return read_table(spark, tables, name)


def load_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    name: str = "tickets",
) -> DataFrame:
    """Replace a managed table with an unchanged copy of one source table."""
    return replace_table(
        read_table(spark, source, name), target or scratch_table(spark, name)
    )


def append_new_bookings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append bookings not yet in the target, creating it with the declared schema if missing."""
    target = target or scratch_table(spark, "bookings")
    existing_df = get_or_create_table(
        spark, target, StructType.fromDDL(SCHEMAS["bookings"])
    )
    new_bookings = read_table(spark, source, "bookings").join(
        existing_df, "book_ref", "left_anti"
    )
    return append_to_table(new_bookings, target)


def load_into_new_database(
    spark: SparkSession,
    source: Source,
    database: str | None = None,
    location: str | None = None,
    name: str = "bookings",
) -> DataFrame:
    """Create a database at ``location`` unless it exists, and copy one source table into it."""
    if database is None:
        database = scratch_database_name()
        location = scratch_path(spark, "database")
    create_database(spark, database, location)
    return load_table(spark, source, f"{database}.{name}", name)
