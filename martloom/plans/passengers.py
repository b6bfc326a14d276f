"""Passenger totals, contact details and co-traveller relationships."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.documents import starts_with_json_object, extract_string_fields
from martloom.functions.fingerprint import multiset_fingerprint
from martloom.functions.numbers import sum_money, sum_or_zero
from martloom.functions.text import SEPARATOR, is_blank
from martloom.functions.times import format_duration
from martloom.operators.graphs import connected_components
from martloom.operators.ordered import (
    OrderedGroups,
    max_before,
    next_row,
    with_row_number,
)
from martloom.operators.overlap import find_cooccurring_pairs
from martloom.operators.sizes import hint_hash_join, repartition_if_small
from martloom.operators.skew import lookup_join
from martloom.plans import airline
from martloom.plans.report import measures
from martloom.sources.tables import Source, read_table


def aggregate_passenger_totals(
    tickets: DataFrame, ticket_totals: DataFrame, *aggregates: Column
) -> DataFrame:
    """Count ``bookings`` and apply ``aggregates`` to ticket totals per non-null passenger ID."""
    return (
        hint_hash_join(tickets.select("ticket_no", "book_ref", "passenger_id").dropna())
        .join(ticket_totals, "ticket_no", "left")
        .groupBy("passenger_id")
        .agg(F.count_distinct("book_ref").alias("bookings"), *aggregates)
    )


def passenger_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each passenger's booking, ticket and leg counts, total spend and flying time.

    Spend excludes cancelled and unknown flights; flying time includes only completed flights.
    """
    flights = read_table(spark, source, "flights").select(
        "flight_id",
        airline.is_known_not_cancelled().alias("payable"),
        airline.valid_flown_seconds().alias("flown_seconds"),
    )
    legs = airline.Legs(spark, source)
    flight_legs = legs.by_ticket(
        legs.on_flights(legs.repeated("amount"), flights, "left")
    ).distinct()
    totals = aggregate_passenger_totals(
        read_table(spark, source, "tickets"),
        airline.aggregate_ticket_totals(flight_legs),
        F.count("*").alias("tickets"),
        sum_or_zero("legs").alias("legs"),
        sum_money("spent").alias("spent"),
        sum_or_zero("flown_seconds").alias("flown_seconds"),
    )
    return totals.withColumn("flying_time", format_duration(F.col("flown_seconds")))


def passenger_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return a text line per ticket, numbered globally by descending booking size, then by line."""
    lines = measures.passenger_lines(spark, source)
    booking_sizes = measures.booking_sizes(spark, source)
    lines_with_size = lookup_join(lines, booking_sizes, "book_ref").drop("book_ref")
    numbered_lines = with_row_number(
        lines_with_size, [F.desc("booking_size"), "line", "ticket_no"]
    )
    return numbered_lines.select("ticket_no", "position", "booking_size", "line")


def with_contacts(tickets: DataFrame) -> DataFrame:
    """Parse the contact JSON and add its parse ``state``, digits-only ``phone`` and ``email``."""
    raw_json = F.col("contact_data")
    contact = F.col("contact")
    parsed = F.when(
        starts_with_json_object(raw_json),
        F.get(extract_string_fields(raw_json, ["phone", "email"]), 0),
    )
    parse_state = F.when(is_blank(raw_json), "missing").when(
        contact.isNull(), "malformed"
    )
    contact_columns = {
        "state": parse_state.otherwise("parsed"),
        "phone": F.nullif(F.regexp_replace(contact["phone"], "[^0-9]", ""), F.lit("")),
        "email": F.nullif(F.lower(F.trim(contact["email"])), F.lit("")),
    }
    repartitioned = repartition_if_small(tickets, "ticket_no")
    return (
        repartitioned.withColumn("contact", parsed)
        .withColumns(contact_columns)
        .drop("contact")
    )


def ticket_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each ticket's phone and email into columns. Both are null for malformed JSON."""
    tickets = with_contacts(read_table(spark, source, "tickets"))
    return tickets.select("ticket_no", "state", "phone", "email")


def _read_booked_passengers(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "tickets").select("book_ref", "passenger_id").dropna()
    )


def repeat_parties(spark: SparkSession, source: Source) -> DataFrame:
    """Find parties of two or more that make up the full passenger list of multiple bookings.

    Bookings are matched by fingerprint. The passenger list is only collected for the first booking
    of each repeat party, so a very large one-off booking is never collected into an array.
    """
    booked_passengers = _read_booked_passengers(spark, source)
    fingerprint = multiset_fingerprint(F.col("passenger_id"))
    recurring_parties = (
        booked_passengers.groupBy("book_ref")
        .agg(F.count("*").alias("size"), fingerprint.alias("fingerprint"))
        .filter(F.col("size") >= 2)
        .groupBy("size", "fingerprint")
        .agg(F.min("book_ref").alias("book_ref"), F.count("*").alias("bookings"))
        .filter(F.col("bookings") >= 2)
        .select("book_ref", "bookings")
    )
    passenger_ids = F.sort_array(F.collect_list("passenger_id"))
    return (
        lookup_join(booked_passengers, recurring_parties, "book_ref")
        .groupBy(F.col("book_ref").alias("first_book_ref"), "bookings")
        .agg(
            F.array_join(passenger_ids, SEPARATOR).alias("party"),
            F.size(passenger_ids).alias("party_size"),
        )
        .select("party", "party_size", "bookings", "first_book_ref")
    )


def co_traveller_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return passenger pairs sharing at least two bookings, with each one's total booking count."""
    pairs = find_cooccurring_pairs(_read_booked_passengers(spark, source))
    return pairs.toDF(
        "passenger_a", "passenger_b", "shared", "bookings_a", "bookings_b"
    )


def co_traveller_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group passengers into connected components linked by shared bookings.

    Each group's ID is its smallest passenger ID.
    """
    booked_passengers = _read_booked_passengers(spark, source)
    # Linking each passenger to one representative per booking gives the same components as
    # linking all pairs.
    representatives = booked_passengers.groupBy("book_ref").agg(
        F.min("passenger_id").alias("first")
    )
    edges = lookup_join(booked_passengers, representatives, "book_ref").select(
        "passenger_id", "first"
    )
    components = connected_components(edges).toDF(
        "passenger_id", "group_id", "group_size"
    )
    return (
        booked_passengers.select("passenger_id")
        .distinct()
        .join(components, "passenger_id", "left")
        .select(
            "passenger_id",
            F.coalesce("group_id", "passenger_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def passenger_overlapping_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Find passengers booked on non-cancelled flights with overlapping scheduled times.

    In departure order, a flight overlaps another if and only if an earlier flight arrives after it
    departs or the next flight departs before it arrives. This avoids pairwise comparisons.
    """
    tickets = (
        read_table(spark, source, "tickets")
        .select("ticket_no", "passenger_id")
        .dropna()
    )
    flights = (
        read_table(spark, source, "flights")
        .filter(airline.is_flyable())
        .select("flight_id", "scheduled_departure", "scheduled_arrival")
    )
    legs = airline.Legs(spark, source)
    passenger_flights = (
        legs.of_tickets(legs.repeated(), tickets).drop("ticket_no").distinct()
    )
    departure = F.col("scheduled_departure")
    arrival = F.col("scheduled_arrival")
    timeline = OrderedGroups.of(
        legs.on_flights(passenger_flights, flights),
        ["passenger_id"],
        ["scheduled_departure", "flight_id"],
    ).scan(busy_until=max_before(arrival), next=next_row("scheduled_departure"))
    has_overlap = (F.col("busy_until") > departure) | (
        F.col("next.scheduled_departure") < arrival
    )
    return (
        timeline.rows()
        .groupBy("passenger_id")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(has_overlap).alias("overlapping"),
            F.min(F.when(has_overlap, departure)).alias("first_departure"),
        )
        .filter(F.col("overlapping") > 0)
    )
