"""Jobs that build tables from flight legs, the warehouse's largest table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martloom.operators.columns import require_columns
from martloom.plans import airline, estimates
from martloom.plans.report.measures import dated_flights
from martloom.scratch import materialize, scratch_table
from martloom.sinks.tables import replace_table, replace_tables
from martloom.sources.schemas import SCHEMAS
from martloom.sources.tables import Source, read_raw_table, read_table


def validated_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Deduplicate legs, writing valid rows to ``target`` and invalid rows to ``quarantine``.

    Returns the union of both tables. ``reason`` explains why a leg was quarantined, and ``copies``
    counts its occurrences in the input.
    """
    expected_schema = StructType.fromDDL(SCHEMAS["ticket_flights"])
    require_columns(read_raw_table(spark, source, "ticket_flights"), expected_schema)
    target = target or scratch_table(spark, "legs")

    tickets = read_table(spark, source, "tickets").select(
        "ticket_no", F.lit(True).alias("ticket")
    )
    flights = read_table(spark, source, "flights").select(
        "flight_id", F.lit(True).alias("flight")
    )
    legs = airline.Legs(spark, source)
    flagged_df = legs.by_ticket(
        legs.on_flights(legs.stored.select(expected_schema.names), flights, "left")
    )
    deduped_df = flagged_df.groupBy(flagged_df.columns).agg(
        F.count("*").alias("copies")
    )
    reason = (
        F.when(F.isnull("ticket"), "unknown_ticket")
        .when(F.isnull("flight"), "unknown_flight")
        .when(F.isnull("amount") | (F.col("amount") < 0), "bad_amount")
    )
    joined_df = legs.of_tickets(deduped_df, tickets, "left")
    validated_df = materialize(
        joined_df.select(*expected_schema.names, "copies", reason.alias("reason")),
        "legs",
    )

    dfs_by_table = {
        target: validated_df.filter(F.isnull("reason")).drop("reason"),
        quarantine
        or f"{target}_quarantine": validated_df.filter(F.isnotnull("reason")),
    }
    valid_df, quarantined_df = replace_tables(spark, dfs_by_table)
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def publish_fact_mart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replace the denormalized leg fact table, partitioned by actual departure date.

    Left joins preserve unmatched legs.
    """
    airports, aircrafts = (
        read_table(spark, source, name) for name in ("airports", "aircrafts")
    )
    flights_with_cities = airline.with_cities(
        dated_flights(spark, source), airports, "left"
    )
    flights = airline.with_model(flights_with_cities, aircrafts, "left").select(
        "flight_id",
        "status",
        "departure_city",
        "arrival_city",
        "model",
        airline.flown_seconds().alias("flown_seconds"),
        airline.DEPARTURE_DATE,
    )
    tickets = read_table(spark, source, "tickets").select(
        "ticket_no", "book_ref", "passenger_id"
    )
    legs = airline.Legs(spark, source)
    distinct_legs = legs.by_ticket(
        legs.repeated("fare_conditions", "amount")
    ).distinct()
    mart = legs.on_flights(
        legs.of_tickets(distinct_legs, tickets, "left"), flights, "left"
    )
    return replace_table(
        mart.select(*distinct_legs.columns, *tickets.columns[1:], *flights.columns[1:]),
        target or scratch_table(spark, "leg_facts"),
        partition_by=[airline.DEPARTURE_DATE],
    )


def publish_passenger_sketches(
    spark: SparkSession, source: Source, target: str | None = None, days: int = 30
) -> DataFrame:
    """Replace the table of daily passenger sketches, and estimate rolling counts from it."""
    sketches = estimates.build_daily_passenger_sketches(spark, source)
    saved_df = replace_table(
        sketches, target or scratch_table(spark, "daily_passengers")
    )
    return estimates.estimate_rolling_passengers(saved_df, days)
