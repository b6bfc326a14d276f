"""Rebook passengers from cancelled flights onto the next flights with available seats.

Each route's available seats are indexed in departure order. A cancelled flight is eligible for a
range of those indexes, so seats are allocated per flight and each leg only needs its own index.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.numbers import divide_truncating
from martloom.functions.times import to_micros, seconds_between
from martloom.operators.ordered import OrderedGroups, sum_before
from martloom.operators.queues import allocate_items
from martloom.operators.skew import lookup_join, skewed_join
from martloom.plans import airline
from martloom.plans.airline import ROUTE_KEYS
from martloom.scratch import materialize
from martloom.sources.tables import Source, read_table

# Tie-break order for equal timestamps: a rebooking window opens before departures and closes after.
_OPENS, _LEAVES, _CLOSES = range(3)
# Legs are joined to flights on blocks of this many seat indexes, which bounds the rows per join
# key on both sides.
_SEATS_PER_BLOCK = 128


def _build_seat_timeline(flights: DataFrame, window: dt.timedelta) -> DataFrame:
    """Build each route's event timeline, with a running total of available seats ``before`` each."""
    departure_micros = F.unix_micros("scheduled_departure")
    event_types = F.when(airline.is_cancelled(), F.lit([_OPENS, _CLOSES])).otherwise(
        F.lit([_LEAVES])
    )
    events = (
        flights.filter(
            F.when(airline.is_cancelled(), F.col("legs")).otherwise(F.col("free")) > 0
        )
        .withColumn("kind", F.explode(event_types))
        .withColumn(
            "time",
            F.when(
                F.col("kind") == _CLOSES, departure_micros + to_micros(window)
            ).otherwise(departure_micros),
        )
    )
    available_seats = F.when(F.col("kind") == _LEAVES, F.col("free"))
    ordered_events = OrderedGroups.of(events, ROUTE_KEYS, ["time", "kind", "flight_id"])
    return materialize(
        ordered_events.scan(before=sum_before(available_seats)).rows(), "timeline"
    )


def cancelled_leg_rebooking(
    spark: SparkSession, source: Source, window: dt.timedelta = dt.timedelta(hours=72)
) -> DataFrame:
    """Return each cancelled leg's ``new_flight_id`` and wait, or nulls if it can't be rebooked.

    Legs are processed in order of departure, flight and ticket. Each is assigned to the earliest
    flight on its route that departs within ``window`` and still has an available seat. Fare classes
    and connections are ignored.
    """
    legs = materialize(airline.Legs(spark, source).once(), "legs")
    seat_counts = (
        read_table(spark, source, "seats")
        .groupBy("aircraft_code")
        .agg(F.count("*").alias("seats"))
    )
    flights = (
        lookup_join(
            read_table(spark, source, "flights"), seat_counts, "aircraft_code", "left"
        )
        .join(
            legs.groupBy("flight_id").agg(F.count("*").alias("legs")),
            "flight_id",
            "left",
        )
        .withColumn("free", F.col("seats") - F.zeroifnull("legs"))
        .select(
            "flight_id", *ROUTE_KEYS, "scheduled_departure", "status", "legs", "free"
        )
    )
    timeline = _build_seat_timeline(flights, window)
    seat_offset = F.col("before")
    requests = (
        timeline.filter(airline.is_cancelled())
        .groupBy(
            *ROUTE_KEYS,
            "scheduled_departure",
            "flight_id",
            F.col("legs").alias("wanted"),
        )
        .agg(F.min(seat_offset).alias("low"), F.max(seat_offset).alias("high"))
    )
    allocations = materialize(
        allocate_items(requests, ROUTE_KEYS, ["scheduled_departure", "flight_id"]),
        "allotted",
    )

    queued_legs = OrderedGroups.of(
        lookup_join(legs, allocations, "flight_id"), ["flight_id"], ["ticket_no"]
    )
    seat_index = F.col("first") + F.col("place")
    block_id = F.when(
        seat_index < F.col("stop"), divide_truncating(seat_index, _SEATS_PER_BLOCK)
    )
    indexed_legs = materialize(
        queued_legs.scan(place=sum_before(F.lit(1)))
        .rows()
        .withColumn("block", block_id)
    )
    block_bounds = (
        divide_truncating(bound, _SEATS_PER_BLOCK)
        for bound in (seat_offset, seat_offset + F.col("free") - 1)
    )
    candidate_flights = timeline.filter(~airline.is_cancelled()).select(
        *ROUTE_KEYS,
        F.explode(F.sequence(*block_bounds)).alias("block"),
        F.col("flight_id").alias("new_flight_id"),
        F.col("scheduled_departure").alias("new_departure"),
        seat_offset,
        "free",
    )
    wait_seconds = seconds_between("scheduled_departure", "new_departure").alias(
        "wait_seconds"
    )
    return (
        skewed_join(indexed_legs, candidate_flights, [*ROUTE_KEYS, "block"], "left")
        .filter(
            seat_offset.isNull()
            | ((seat_index >= seat_offset) & (seat_index < seat_offset + F.col("free")))
        )
        .select("ticket_no", "flight_id", "new_flight_id", wait_seconds)
    )
