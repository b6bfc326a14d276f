"""Ticket itineraries and the connections between their consecutive legs."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.numbers import MONEY_TOTAL_TYPE
from martloom.functions.text import code_to_number, number_to_code
from martloom.functions.times import to_micros, micros_between
from martloom.operators.ordered import OrderedGroups, previous_row, sort_prefix
from martloom.plans import airline
from martloom.plans.report import measures
from martloom.sources.tables import Source, read_table

MAX_LAYOVER = dt.timedelta(hours=24)
MIN_ACTUAL_LAYOVER = dt.timedelta(minutes=30)

_LEG_ORDER = ("scheduled_departure", "flight_id")
_TICKET_KEY = ("ticket_digits", "ticket_text")


def _with_ticket_key(legs: DataFrame) -> DataFrame:
    """Replace ``ticket_no`` with the numeric ``ticket_digits`` to reduce shuffle size.

    Ticket numbers that can't be encoded numerically are kept as strings in ``ticket_text``.
    """
    return (
        legs.withColumn("ticket_digits", code_to_number(F.col("ticket_no")))
        .withColumn(
            "ticket_text", F.when(F.isnull("ticket_digits"), F.col("ticket_no"))
        )
        .drop("ticket_no")
    )


def _with_duration(flights: DataFrame) -> DataFrame:
    """Replace ``scheduled_arrival`` with ``duration`` in microseconds.

    Durations repeat, so they compress well in a shuffle. If the departure is null, the duration
    is measured from the Unix epoch so that the arrival can still be recovered.
    """
    departure_micros = F.zeroifnull(F.unix_micros("scheduled_departure"))
    with_duration = flights.withColumn(
        "scheduled_arrival", F.unix_micros("scheduled_arrival") - departure_micros
    )
    return with_duration.withColumnRenamed("scheduled_arrival", "duration")


def _scheduled_arrival(leg: Column) -> Column:
    departure_micros = F.zeroifnull(F.unix_micros(leg["scheduled_departure"]))
    return F.timestamp_micros(departure_micros + leg["duration"])


def ticket_itineraries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's itinerary with its start and end times, route breaks and total fare.

    Only legs on known flights are included. The itinerary is a single value, so all of a ticket's
    distinct flights must be collected in one task. Legs are deduplicated before the shuffle.
    """
    flights = read_table(spark, source, "flights").select(
        *_LEG_ORDER, "scheduled_arrival", *airline.ROUTE_KEYS
    )
    legs = airline.Legs(spark, source)
    schedule = _with_duration(flights)
    # Grouping columns are shuffled and hashes don't compress, so use numeric keys directly as
    # the sort prefix.
    ticket_digits = F.col("ticket_digits")
    ticket_text = F.col("ticket_text")
    key_prefix = F.when(ticket_text.isNull(), ticket_digits).otherwise(
        sort_prefix("ticket_text")
    )
    journeys = (
        legs.on_flights(_with_ticket_key(legs.repeated("amount")), schedule)
        .groupBy(key_prefix.alias("lead"), ticket_text)
        .agg(
            F.sort_array(F.collect_set(F.struct(*schedule.columns, "amount"))).alias(
                "journey"
            )
        )
    )
    journey = F.col("journey")
    first_leg = F.element_at(journey, 1)
    last_leg = F.element_at(journey, -1)
    leg_routes = F.transform(
        journey, lambda leg: F.concat_ws("-", *(leg[key] for key in airline.ROUTE_KEYS))
    )
    route_breaks = F.filter(
        journey,
        lambda leg, i: leg["departure_airport"]
        != F.get(journey, i - 1)["arrival_airport"],
    )
    total_fare = F.aggregate(
        journey["amount"],
        F.lit(None).cast(MONEY_TOTAL_TYPE),
        lambda acc, fare: F.coalesce(acc + fare, acc, fare).cast(MONEY_TOTAL_TYPE),
    )
    return journeys.select(
        F.coalesce(ticket_text, number_to_code(F.col("lead"))).alias("ticket_no"),
        F.size(journey).alias("legs"),
        F.array_join(leg_routes, ",").alias("itinerary"),
        first_leg["scheduled_departure"].alias("first_departure"),
        _scheduled_arrival(last_leg).alias("last_arrival"),
        F.size(route_breaks).alias("breaks"),
        (last_leg["arrival_airport"] == first_leg["departure_airport"]).alias(
            "round_trip"
        ),
        total_fare.alias("amount"),
    )


def _find_connections(
    spark: SparkSession, source: Source, *extra_columns: str
) -> DataFrame:
    """Return legs that depart from the previous leg's arrival airport within ``MAX_LAYOVER``.

    Each row has its flight's route, scheduled departure, ``duration`` and ``extra_columns``. The
    ``inbound`` struct holds the same fields for the ticket's previous leg.
    """
    flights = read_table(spark, source, "flights").select(
        *_LEG_ORDER, "scheduled_arrival", *airline.ROUTE_KEYS, *extra_columns
    )
    legs = airline.Legs(spark, source)
    schedule = _with_duration(flights)
    # Duplicate legs are adjacent after sorting, so a separate deduplication shuffle is only
    # needed when there are enough of them to make a ticket a hot key.
    booked_legs = legs.once() if legs.hot_tickets else legs.repeated()
    flight_legs = legs.on_flights(_with_ticket_key(booked_legs), schedule)
    journeys = OrderedGroups.of(
        flight_legs, _TICKET_KEY, _LEG_ORDER, skewed=bool(legs.hot_tickets)
    )
    layover = micros_between(
        _scheduled_arrival(F.col("inbound")), "scheduled_departure"
    )
    return (
        journeys.scan(inbound=previous_row(*schedule.columns))
        .rows()
        .filter(F.col("inbound.flight_id") != F.col("flight_id"))
        .filter(F.col("inbound.arrival_airport") == F.col("departure_airport"))
        .filter(layover.between(0, to_micros(MAX_LAYOVER)))
    )


def missed_connections(spark: SparkSession, source: Source) -> DataFrame:
    """Count cancelled, undecided, missed and made connections per transfer airport."""
    connections = _find_connections(
        spark, source, "status", "actual_departure", "actual_arrival"
    )
    layover = micros_between("inbound.actual_arrival", "actual_departure")
    outcome = (
        F.when(
            airline.is_cancelled() | airline.is_cancelled("inbound.status"), "cancelled"
        )
        .when(layover.isNull(), "undecided")
        .when(layover < to_micros(MIN_ACTUAL_LAYOVER), "missed")
        .otherwise("made")
    )
    outcomes = ("cancelled", "undecided", "missed", "made")
    return (
        connections.withColumns(
            {"airport_code": F.col("departure_airport"), "outcome": outcome}
        )
        .groupBy("airport_code")
        .agg(
            F.count("*").alias("connections"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
        )
    )


def unserved_city_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transfer count and top transfer airport for city pairs with no direct flight."""
    transfer_counts = (
        _find_connections(spark, source)
        .withColumnRenamed("departure_airport", "via")
        .select("inbound.departure_airport", "arrival_airport", "via")
        .groupBy(*airline.ROUTE_KEYS, "via")
        .agg(F.count("*").alias("transfers"))
    )
    city_columns = ("departure_city", "arrival_city")
    total_transfers = F.sum("transfers").alias("transfers")
    busiest_airport = F.min_by("via", F.struct(-F.col("transfers"), "via"))
    return (
        airline.with_cities(transfer_counts, read_table(spark, source, "airports"))
        .filter(F.col("departure_city") != F.col("arrival_city"))
        .groupBy(
            F.least(*city_columns).alias("city1"),
            F.greatest(*city_columns).alias("city2"),
            "via",
        )
        .agg(total_transfers)
        .groupBy("city1", "city2")
        .agg(total_transfers, busiest_airport.alias("main_airport"))
        .join(measures.city_links(spark, source), ["city1", "city2"], "left_anti")
    )
