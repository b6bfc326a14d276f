"""The tables behind the report's answers. Each can be run by itself to see why an answer is so.

Unlike the marts, the report takes the tables as loaded: a leg that was loaded twice counts twice.
Large tables are aggregated by the join key before they are joined wherever the measure allows it.
"""

import datetime as dt
from collections.abc import Callable, Mapping
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.numbers import divide_truncating
from martloom.functions.times import (
    format_duration,
    seconds_between,
    utc_day,
    in_time_range,
)
from martloom.operators.graphs import find_missing_pairs, to_undirected
from martloom.operators.ranking import filter_extreme_rows
from martloom.operators.sizes import hint_hash_join
from martloom.operators.skew import lookup_join
from martloom.plans import airline
from martloom.sources.tables import Source, read_table

# What the report asks about unless it is told otherwise.
BOOKING_SIZE = 3
HOME_CITY = "Москва"
PERIOD_START = dt.date(2016, 9, 1)
PERIOD_END = dt.date(2016, 10, 1)
DAY_TRIP_CITY = "Санкт-Петербург"
DAY_TRIP_DATE = dt.date(2016, 9, 13)
LONG_HAUL_SECONDS = 3 * 3600
LONG_HAUL_CITIES = 5

IDENTITY_COLUMNS = ("passenger_id", "passenger_name", "contact_data")

Plan = Callable[[SparkSession, Source], DataFrame]


def shareable(measure: Plan) -> Plan:
    """Let a source supply a measure ready-made, under its name, for several plans to share."""

    @wraps(measure)
    def supplied_or_computed(spark: SparkSession, source: Source) -> DataFrame:
        if isinstance(source, Mapping) and measure.__name__ in source:
            return read_table(spark, source, measure.__name__)
        return measure(spark, source)

    return supplied_or_computed


# Bookings


def table_counts(spark: SparkSession, source: Source) -> DataFrame:
    """One row with the number of tickets and of bookings, ticketless ones included."""
    bookings = read_table(spark, source, "bookings").agg(F.count("*")).scalar()
    tickets = read_table(spark, source, "tickets").agg(F.count("*").alias("tickets"))
    return tickets.withColumn("bookings", bookings)


def mean_booking_size(spark: SparkSession, source: Source) -> DataFrame:
    """One row with the tickets per booking and the whole part of that; null without bookings."""
    tickets = F.col("tickets")
    bookings = F.nullifzero("bookings")
    return table_counts(spark, source).select(
        (tickets / bookings).alias("mean_size"),
        divide_truncating(tickets, bookings).alias("whole_part"),
    )


@shareable
def booking_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """The number of tickets of each booking that has any."""
    tickets = read_table(spark, source, "tickets")
    return tickets.groupBy("book_ref").agg(F.count("*").alias("booking_size"))


def largest_booking_size(spark: SparkSession, source: Source) -> DataFrame:
    """One row with the most tickets in a booking; null if there are no tickets."""
    return booking_sizes(spark, source).agg(F.max("booking_size").alias("booking_size"))


def large_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """The bookings with more tickets than the mean booking."""
    # A whole number exceeds a fraction exactly if it exceeds the fraction's whole part.
    mean = mean_booking_size(spark, source).select("whole_part").scalar()
    return booking_sizes(spark, source).filter(F.col("booking_size") > mean)


def tickets_by_booking_size(
    spark: SparkSession, source: Source, size: int = BOOKING_SIZE
) -> DataFrame:
    """The tickets of all bookings that have exactly ``size`` tickets."""
    chosen = (
        booking_sizes(spark, source)
        .filter(F.col("booking_size") == size)
        .select("book_ref")
    )
    tickets = read_table(spark, source, "tickets")
    return lookup_join(tickets, chosen, "book_ref", "left_semi").select(
        *tickets.columns
    )


def passenger_lists(
    spark: SparkSession, source: Source, size: int = BOOKING_SIZE
) -> DataFrame:
    """The sorted known passengers of each booking of ``size`` tickets, which bounds the lists."""
    passengers = F.sort_array(F.collect_list("passenger_id")).alias("passengers")
    return (
        tickets_by_booking_size(spark, source, size).groupBy("book_ref").agg(passengers)
    )


def passenger_list_counts(
    spark: SparkSession, source: Source, size: int = BOOKING_SIZE
) -> DataFrame:
    """How many bookings of ``size`` tickets have each passenger list."""
    lists = passenger_lists(spark, source, size)
    return lists.groupBy("passengers").agg(F.count("*").alias("bookings"))


def passenger_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Every ticket as the line of text by which the report lists it."""
    tickets = read_table(spark, source, "tickets")
    return tickets.select(
        "ticket_no", "book_ref", airline.passenger_line().alias("line")
    )


# Tickets and passengers


@shareable
def ticket_leg_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Each ticket that has legs, with its booking, its passenger and the number of legs."""
    legs = read_table(spark, source, "ticket_flights")
    tickets = read_table(spark, source, "tickets").select(
        "ticket_no", "book_ref", "passenger_id"
    )
    counts = legs.groupBy("ticket_no").agg(F.count("*").alias("legs"))
    return hint_hash_join(tickets).join(counts, "ticket_no")


@shareable
def ticket_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Each ticket that has legs, with their number, cost and duration.

    ``spent`` counts flights known not to be cancelled and ``flown_seconds`` completed ones. Either
    is null if there is nothing to add.
    """
    flights = read_table(spark, source, "flights").select(
        "flight_id",
        airline.is_known_not_cancelled().alias("payable"),
        F.when(airline.has_arrived(), airline.flown_seconds()).alias("flown_seconds"),
    )
    legs = airline.Legs(spark, source)
    totals = airline.aggregate_ticket_totals(
        legs.on_flights(legs.repeated("amount"), flights, "left")
    )
    return hint_hash_join(read_table(spark, source, "tickets")).join(
        totals, "ticket_no"
    )


def sum_by_identity(spark: SparkSession, source: Source, measure: str) -> DataFrame:
    """A measure of ``ticket_totals`` summed per passenger id, name and contact."""
    counted = ticket_totals(spark, source).filter(F.col(measure).isNotNull())
    return counted.groupBy(*IDENTITY_COLUMNS).agg(F.sum(measure).alias(measure))


def flying_times(spark: SparkSession, source: Source) -> DataFrame:
    """The time flown under each passenger id, name and contact, in seconds and as HH:MM:SS."""
    totals = sum_by_identity(spark, source, "flown_seconds")
    return totals.withColumn("flying_time", format_duration(F.col("flown_seconds")))


# Flights


def timetable(spark: SparkSession, source: Source) -> DataFrame:
    """Every flight as it was planned, under a traveller's names for the columns."""
    return read_table(spark, source, "flights").select(
        "flight_id",
        "flight_no",
        F.col("departure_airport").alias("origin"),
        F.col("scheduled_departure").alias("leaves_at"),
        F.col("arrival_airport").alias("destination"),
        F.col("scheduled_arrival").alias("lands_at"),
    )


def dated_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Every flight with the UTC day on which it actually left, if it did."""
    return airline.with_departure_date(read_table(spark, source, "flights"))


def completed_flights(spark: SparkSession, source: Source) -> DataFrame:
    """The flights that have arrived."""
    return read_table(spark, source, "flights").filter(airline.has_arrived())


def uncancelled_flights(spark: SparkSession, source: Source) -> DataFrame:
    """The flights that have a status other than cancelled."""
    return read_table(spark, source, "flights").filter(airline.is_known_not_cancelled())


def departures(spark: SparkSession, source: Source) -> DataFrame:
    """The uncancelled flights that have actually left."""
    return uncancelled_flights(spark, source).filter(
        F.col("actual_departure").isNotNull()
    )


def departure_days(spark: SparkSession, source: Source) -> DataFrame:
    """The UTC day of each departure."""
    return departures(spark, source).select(
        "flight_id", utc_day("actual_departure").alias("day")
    )


def daily_departures(spark: SparkSession, source: Source) -> DataFrame:
    """The number of departures on each day that has any."""
    return (
        departure_days(spark, source).groupBy("day").agg(F.count("*").alias("flights"))
    )


def period_departures(
    spark: SparkSession,
    source: Source,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """The departures from ``start`` up to, but not including, ``end``."""
    if end <= start:
        raise ValueError(f"The period from {start} to {end} is empty")
    return departures(spark, source).filter(
        in_time_range("actual_departure", start, end)
    )


def filter_by_departure_city(
    spark: SparkSession, source: Source, flights: DataFrame, city: str
) -> DataFrame:
    """Those of ``flights`` that leave from any airport of a city."""
    airports = read_table(spark, source, "airports").filter(F.col("city") == city)
    codes = airports.select(F.col("airport_code").alias("departure_airport"))
    return lookup_join(flights, codes, "departure_airport", "left_semi").select(
        *flights.columns
    )


def city_departures(
    spark: SparkSession,
    source: Source,
    city: str = HOME_CITY,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """The departures from one city in a period."""
    return filter_by_departure_city(
        spark, source, period_departures(spark, source, start, end), city
    )


def city_departure_rate(
    spark: SparkSession,
    source: Source,
    city: str = HOME_CITY,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """One row with a city's departures in a period and their whole number per day."""
    flights = F.count("*")
    return city_departures(spark, source, city, start, end).agg(
        flights.alias("flights"),
        divide_truncating(flights, (end - start).days).alias("per_day"),
    )


def flight_durations(spark: SparkSession, source: Source) -> DataFrame:
    """The scheduled and actual duration of each completed flight."""
    return completed_flights(spark, source).select(
        "flight_id",
        "departure_airport",
        seconds_between("scheduled_departure", "scheduled_arrival").alias(
            "scheduled_seconds"
        ),
        airline.flown_seconds().alias("flown_seconds"),
    )


def flight_deviations(spark: SparkSession, source: Source) -> DataFrame:
    """How much longer than scheduled each completed flight took, with swapped times put right."""
    deviation = F.abs("flown_seconds") - F.col("scheduled_seconds")
    return flight_durations(spark, source).select(
        "flight_id", deviation.alias("deviation_seconds")
    )


def net_deviation(spark: SparkSession, source: Source) -> DataFrame:
    """One row with the sum of all deviations, in which short and long flights cancel out."""
    return flight_deviations(spark, source).agg(
        F.sum("deviation_seconds").alias("net_seconds")
    )


def city_mean_durations(spark: SparkSession, source: Source) -> DataFrame:
    """The mean duration of each city's completed departures. Untimed flights count as zero."""
    airports = read_table(spark, source, "airports")
    return (
        airline.with_city(flight_durations(spark, source), airports, "departure")
        .groupBy(F.col("departure_city").alias("city"))
        .agg((F.sum("flown_seconds") / F.count("*")).alias("mean_seconds"))
    )


def long_haul_candidates(
    spark: SparkSession, source: Source, seconds: int = LONG_HAUL_SECONDS
) -> DataFrame:
    """The cities whose departures last more than ``seconds`` on average."""
    return city_mean_durations(spark, source).filter(F.col("mean_seconds") > seconds)


def long_haul_leaders(
    spark: SparkSession,
    source: Source,
    seconds: int = LONG_HAUL_SECONDS,
    count: int = LONG_HAUL_CITIES,
) -> DataFrame:
    """The ``count`` long-haul cities with the longest mean, in order of name."""
    candidates = long_haul_candidates(spark, source, seconds)
    return (
        candidates.orderBy(F.desc("mean_seconds"), "city").limit(count).orderBy("city")
    )


@shareable
def flight_sales(spark: SparkSession, source: Source) -> DataFrame:
    """The legs and revenue of each flight id that has legs."""
    return airline.aggregate_flight_sales(read_table(spark, source, "ticket_flights"))


def best_selling_flight(spark: SparkSession, source: Source) -> DataFrame:
    """The completed flight with the largest revenue; the smallest id wins a tie."""
    completed = completed_flights(spark, source).select("flight_id")
    sales = flight_sales(spark, source).join(completed, "flight_id", "left_semi")
    return sales.orderBy(F.desc_nulls_last("revenue"), "flight_id").limit(1)


# The network of cities


def read_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Every city that has an airport."""
    return read_table(spark, source, "airports").select("city").distinct()


def route_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Each route that has a flight of any status, with the cities of its two known airports."""
    routes = read_table(spark, source, "flights").select(*airline.ROUTE_KEYS).distinct()
    return airline.with_cities(routes, read_table(spark, source, "airports"))


def city_routes(spark: SparkSession, source: Source) -> DataFrame:
    """The different pairs of departure and arrival city."""
    return (
        route_cities(spark, source).select("departure_city", "arrival_city").distinct()
    )


@shareable
def city_links(spark: SparkSession, source: Source) -> DataFrame:
    """Linked cities as ``(city1, city2)``, both ways. A flight within a city links it to itself."""
    ends = route_cities(spark, source).select("departure_city", "arrival_city")
    return to_undirected(ends).toDF("city1", "city2")


def linked_city_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Each pair of different linked cities, once."""
    return city_links(spark, source).filter(F.col("city1") < F.col("city2"))


def unlinked_city_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Each pair of different cities that are not linked, once."""
    pairs = find_missing_pairs(
        read_cities(spark, source), linked_city_pairs(spark, source)
    )
    return pairs.toDF("city1", "city2")


def least_linked_cities(spark: SparkSession, source: Source) -> DataFrame:
    """The linked cities with the fewest neighbours, all ties included."""
    degrees = city_links(spark, source).groupBy(F.col("city1").alias("city"))
    return filter_extreme_rows(
        degrees.agg(F.count("*").alias("neighbours")), "neighbours", F.min
    )


def cities_unlinked_to(
    spark: SparkSession, source: Source, city: str = HOME_CITY
) -> DataFrame:
    """The other cities that are not linked to one city; none if that city has no airport."""
    everywhere = read_cities(spark, source)
    has_airport = everywhere.filter(F.col("city") == city).exists()
    neighbours = (
        city_links(spark, source).filter(F.col("city1") == city).select("city2")
    )
    return everywhere.filter(has_airport & (F.col("city") != city)).subtract(neighbours)
