"""Ticket sales metrics by period and flight. Duplicate legs are counted once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.functions.geography import great_circle_km
from martloom.functions.numbers import sum_money, sum_or_zero
from martloom.functions.times import utc_day, utc_month
from martloom.operators.ranking import top_per_group
from martloom.operators.skew import lookup_join
from martloom.plans import airline
from martloom.plans.report import measures
from martloom.sources.tables import Source, read_table


def read_ticket_booking_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's ``book_date``, excluding tickets with a missing or undated booking."""
    tickets = read_table(spark, source, "tickets").select("ticket_no", "book_ref")
    bookings = (
        read_table(spark, source, "bookings").select("book_ref", "book_date").dropna()
    )
    return lookup_join(tickets, bookings, "book_ref").drop("book_ref")


def booking_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily sales and cumulative legs sold per fare class, by days before departure."""
    flights = read_table(spark, source, "flights").select(
        "flight_id", "scheduled_departure"
    )
    legs = airline.Legs(spark, source)
    scheduled_legs = legs.on_flights(
        legs.repeated("fare_conditions", "amount"), flights
    )
    days_ahead = F.datediff(utc_day("scheduled_departure"), utc_day("book_date"))
    daily_sales = (
        legs.of_tickets(
            legs.by_ticket(scheduled_legs).distinct(),
            read_ticket_booking_dates(spark, source),
        )
        .groupBy("fare_conditions", days_ahead.alias("days_ahead"))
        .agg(F.count("*").alias("legs"), sum_money("amount").alias("revenue"))
    )
    # Window partitions stay small: after aggregation, each fare class has one row per day.
    fare_class_window = Window.partitionBy("fare_conditions")
    cumulative_legs = F.sum("legs").over(
        fare_class_window.orderBy(F.desc("days_ahead"))
    )
    return daily_sales.withColumns(
        {
            "legs_so_far": cumulative_legs,
            "share_so_far": cumulative_legs / F.sum("legs").over(fare_class_window),
        }
    )


def flight_load_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each flight's load factor and its oversold seats, summed over fare classes."""
    seats = read_table(spark, source, "seats")
    aircraft_capacity = seats.groupBy("aircraft_code").agg(F.count("*").alias("seats"))
    cabin_capacity = seats.groupBy("aircraft_code", "fare_conditions").agg(
        F.count("*").alias("cabin")
    )
    legs_sold = (
        airline.Legs(spark, source)
        .once("fare_conditions")
        .groupBy("flight_id", "fare_conditions")
        .agg(F.count("*").alias("legs"))
    )
    flights = read_table(spark, source, "flights").select("flight_id", "aircraft_code")
    oversold_seats = F.greatest(F.col("legs") - F.zeroifnull("cabin"), F.lit(0))
    per_class = flights.join(legs_sold, "flight_id", "left")
    per_flight = (
        lookup_join(
            per_class, cabin_capacity, ["aircraft_code", "fare_conditions"], "left"
        )
        .groupBy("flight_id", "aircraft_code")
        .agg(
            sum_or_zero("legs").alias("legs"),
            sum_or_zero(
                F.when(F.col("fare_conditions").isNotNull(), oversold_seats)
            ).alias("oversold"),
        )
    )
    return lookup_join(per_flight, aircraft_capacity, "aircraft_code", "left").select(
        "flight_id",
        F.zeroifnull("seats").alias("seats"),
        "legs",
        (F.col("legs") / F.col("seats")).alias("load_factor"),
        F.when(F.col("seats").isNotNull(), F.col("oversold")).alias("oversold"),
    )


def _read_completed_flight_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return completed flights with ``legs`` and ``revenue``, both null if there were no sales."""
    sales = airline.aggregate_flight_sales(airline.Legs(spark, source).once("amount"))
    return measures.completed_flights(spark, source).join(sales, "flight_id", "left")


def route_revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up completed flights, legs and revenue by city pair and month, including subtotals.

    ``level`` is the number of grouping columns for the row, so 0 is the grand total.
    """
    airports = read_table(spark, source, "airports")
    group_keys = ("departure_city", "arrival_city", "month")
    return (
        airline.with_cities(_read_completed_flight_sales(spark, source), airports)
        .withColumn("month", utc_month("scheduled_departure"))
        .rollup(*group_keys)
        .agg(
            (len(group_keys) - F.bit_count(F.grouping_id())).alias("level"),
            F.count("*").alias("flights"),
            sum_or_zero("legs").alias("legs"),
            sum_money("revenue").alias("revenue"),
        )
        .select("level", *group_keys, "flights", "legs", "revenue")
    )


def fleet_monthly_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate completed flights, legs and flight time by aircraft model and month."""
    aircrafts = read_table(spark, source, "aircrafts")
    usage = (
        airline.with_model(_read_completed_flight_sales(spark, source), aircrafts)
        .groupBy("model", utc_month("scheduled_departure").alias("month"))
        .agg(
            F.count("*").alias("flights"),
            sum_or_zero("legs").alias("legs"),
            sum_or_zero(airline.valid_flown_seconds()).alias("flown_seconds"),
        )
    )
    month_total = F.sum("flights").over(Window.partitionBy("month"))
    return usage.withColumn("flight_share", F.col("flights") / month_total)


def top_flights_per_city(
    spark: SparkSession, source: Source, count: int = 3
) -> DataFrame:
    """Return the top ``count`` completed flights by revenue for each departure city."""
    flight_sales = _read_completed_flight_sales(spark, source).filter(
        F.col("revenue").isNotNull()
    )
    sales_with_city = airline.with_city(
        flight_sales, read_table(spark, source, "airports"), "departure"
    )
    ranked = top_per_group(
        sales_with_city, ["departure_city"], [F.desc("revenue"), "flight_id"], count
    )
    return ranked.select(
        F.col("departure_city").alias("city"), "place", "flight_id", "legs", "revenue"
    )


def route_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue per passenger-kilometre for each route's completed flights.

    Yield makes short and long routes comparable. It is null when the distance is unknown.
    """
    routes = (
        _read_completed_flight_sales(spark, source)
        .groupBy(*airline.ROUTE_KEYS)
        .agg(sum_or_zero("legs").alias("legs"), sum_money("revenue").alias("revenue"))
    )
    airports = read_table(spark, source, "airports")
    coordinates = airports.select("airport_code", F.struct("latitude", "longitude"))
    for join_key, coordinates_col in zip(
        airline.ROUTE_KEYS, ("start", "end"), strict=True
    ):
        routes = lookup_join(
            routes, coordinates.toDF(join_key, coordinates_col), join_key, "left"
        )
    distance_km = great_circle_km(F.col("start"), F.col("end"))
    passenger_yield = F.try_divide("revenue", F.col("legs") * distance_km)
    return routes.select(
        *airline.ROUTE_KEYS,
        "legs",
        "revenue",
        distance_km.alias("km"),
        passenger_yield.alias("revenue_per_km")
    )


def booking_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly passenger retention, with cohorts defined by first booking month."""
    tickets = (
        read_table(spark, source, "tickets").select("book_ref", "passenger_id").dropna()
    )
    bookings = read_table(spark, source, "bookings")
    booking_months = bookings.select(
        "book_ref", utc_month("book_date").alias("month")
    ).dropna()
    # collect_set is bounded: at most one entry per calendar month for each passenger.
    by_passenger = lookup_join(tickets, booking_months, "book_ref").groupBy(
        "passenger_id"
    )
    cohort_counts = (
        by_passenger.agg(F.collect_set("month").alias("months"))
        .select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("passengers"))
    )
    cohort_size = F.max("passengers").over(Window.partitionBy("cohort"))
    return cohort_counts.withColumn("retention", F.col("passengers") / cohort_size)
