"""Shared definitions and helpers for the airline plans.

A *leg* is one ticket on one flight. Statuses, codes and names are compared exactly, so a status
with a different spelling matches neither ``Arrived`` nor ``Cancelled``.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.text import join_fields
from martloom.functions.times import seconds_between, utc_day
from martloom.operators.skew import HotKeys, lookup_join
from martloom.sources.tables import Source, read_table

AIRLINE_TABLES = (
    "bookings",
    "tickets",
    "ticket_flights",
    "flights",
    "airports",
    "aircrafts",
)
ROUTE_KEYS = ("departure_airport", "arrival_airport")
DEPARTURE_DATE = "date_actual_departure"
LATE_AFTER_SECONDS = 15 * 60
MIN_PLANNED_LAYOVER = dt.timedelta(minutes=45)
# Default training cutoff: models are trained on flights before this date.
FORECAST_START = dt.date(2016, 9, 25)


def has_arrived() -> Column:
    """Return whether a flight is completed."""
    return F.col("status") == "Arrived"


def is_cancelled(status_column: str = "status") -> Column:
    """Return whether a flight is cancelled. Null-safe, so its negation keeps unknown statuses."""
    return F.col(status_column).eqNullSafe("Cancelled")


def is_known_not_cancelled() -> Column:
    """Return whether a flight has a status other than cancelled, or null if the status is null."""
    return F.col("status") != "Cancelled"


def has_departed() -> Column:
    """Return whether a flight has an actual departure time and is known not to be cancelled."""
    return is_known_not_cancelled() & F.col("actual_departure").isNotNull()


def is_flyable() -> Column:
    """Return whether a flight is not cancelled and is scheduled to arrive after it departs."""
    return ~is_cancelled() & (F.col("scheduled_arrival") > F.col("scheduled_departure"))


def flown_seconds() -> Column:
    """Return the actual flight duration in seconds, negative if the timestamps are swapped."""
    return seconds_between("actual_departure", "actual_arrival")


def valid_flown_seconds() -> Column:
    """Return a completed flight's duration, or null for other flights and negative durations."""
    return F.when(has_arrived() & (flown_seconds() >= 0), flown_seconds())


def passenger_line() -> Column:
    """Format a ticket as one line of the passenger list."""
    return join_fields("book_ref", "passenger_id", "passenger_name", "contact_data")


def with_departure_date(flights: DataFrame) -> DataFrame:
    """Add the actual departure date in UTC, the partition column of the flight tables."""
    return flights.withColumn(DEPARTURE_DATE, utc_day("actual_departure"))


def with_city(
    flights: DataFrame, airports: DataFrame, prefix: str, how: str = "inner"
) -> DataFrame:
    """Add ``departure_city`` or ``arrival_city``. An inner join drops unknown airports."""
    cities = airports.select(
        F.col("airport_code").alias(f"{prefix}_airport"),
        F.col("city").alias(f"{prefix}_city"),
    )
    return lookup_join(flights, cities, f"{prefix}_airport", how)


def with_cities(
    flights: DataFrame, airports: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add both ``departure_city`` and ``arrival_city``."""
    return with_city(
        with_city(flights, airports, "departure", how), airports, "arrival", how
    )


def with_model(
    flights: DataFrame, aircrafts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the aircraft's ``model``."""
    return lookup_join(
        flights, aircrafts.select("aircraft_code", "model"), "aircraft_code", how
    )


class Legs:
    """A source's ``ticket_flights`` table, with skew-aware joins to flights and tickets.

    Open-dated legs all reference one placeholder flight, which makes its id a hot join key.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.stored = read_table(spark, source, "ticket_flights")
        self.hot_flights = HotKeys(self.stored, "flight_id")
        self.hot_tickets = HotKeys(self.stored, "ticket_no")

    def repeated(self, *columns: str) -> DataFrame:
        """Select the leg key and ``columns``, keeping duplicate rows."""
        return self.stored.select("ticket_no", "flight_id", *columns)

    def once(self, *columns: str) -> DataFrame:
        """Select the leg key and ``columns``, dropping duplicate rows."""
        return self.repeated(*columns).distinct()

    def by_ticket(self, legs: DataFrame) -> DataFrame:
        """Repartition by ticket so later steps share one shuffle, unless a ticket is a hot key."""
        return legs if self.hot_tickets else legs.repartition("ticket_no")

    def on_flights(
        self, legs: DataFrame, flights: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows derived from this table to ``flights`` on ``flight_id``."""
        return lookup_join(legs, flights, "flight_id", how, self.hot_flights)

    def of_tickets(
        self, legs: DataFrame, tickets: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows derived from this table to ``tickets`` on ``ticket_no``."""
        return lookup_join(legs, tickets, "ticket_no", how, self.hot_tickets)

    def fares_per_ticket(self) -> DataFrame:
        """Count distinct ``legs`` and sum their ``fares`` per ticket, across all flights."""
        legs_by_ticket = (
            self.by_ticket(self.repeated("amount")).distinct().groupBy("ticket_no")
        )
        return legs_by_ticket.agg(
            F.count("*").alias("legs"), F.sum("amount").alias("fares")
        )


def aggregate_flight_sales(legs: DataFrame) -> DataFrame:
    """Count ``legs`` and sum ``revenue`` per flight. Revenue is null if no leg has an amount."""
    return legs.groupBy("flight_id").agg(
        F.count("*").alias("legs"), F.sum("amount").alias("revenue")
    )


def aggregate_ticket_totals(legs: DataFrame) -> DataFrame:
    """Count ``legs`` and sum payable amounts (``spent``) and ``flown_seconds`` per ticket."""
    return legs.groupBy("ticket_no").agg(
        F.count("*").alias("legs"),
        F.sum(F.when(F.col("payable"), F.col("amount"))).alias("spent"),
        F.sum("flown_seconds").alias("flown_seconds"),
    )
