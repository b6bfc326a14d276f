"""Jobs that sync the warehouse's flight tables with the source's live view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.operators.snapshots import DELETED, merge_snapshot
from martloom.plans.airline import DEPARTURE_DATE, with_departure_date
from martloom.plans.report.measures import dated_flights
from martloom.scratch import scratch_table
from martloom.sinks.partitions import refresh_partitions
from martloom.sinks.tables import (
    recover_interrupted_replace,
    replace_table,
    quote_identifier,
)
from martloom.sources.tables import Source, read_table


def publish_by_date(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replace a table with all flights, partitioned by actual departure date (including null)."""
    target = target or scratch_table(spark, "flights_by_date")
    return replace_table(
        dated_flights(spark, source), target, partition_by=[DEPARTURE_DATE]
    )


def refresh_by_date(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rewrite only the date partitions that differ from the live view.

    Returns the action taken for each partition. A missing target is initialized from ``flights``.
    """
    target = target or scratch_table(spark, "flights_by_date")
    if not recover_interrupted_replace(spark, target):
        publish_by_date(spark, source, target)
    return refresh_partitions(
        with_departure_date(read_table(spark, source, "flights_v")), target
    )


def upsert(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Upsert the live view into a table, soft-deleting removed flights with ``is_deleted``.

    A missing target is initialized from ``flights``.
    """
    target = target or scratch_table(spark, "flights")
    if not recover_interrupted_replace(spark, target):
        initial_df = read_table(spark, source, "flights").withColumn(
            DELETED, F.lit(False)
        )
        replace_table(initial_df, target)
    existing_df = spark.table(quote_identifier(target))
    snapshot_df = read_table(spark, source, "flights_v")
    return replace_table(merge_snapshot(existing_df, snapshot_df, "flight_id"), target)
