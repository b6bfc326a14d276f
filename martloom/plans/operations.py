"""Flight operations metrics: punctuality, daily departures and onward connections."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.functions.numbers import sum_or_zero
from martloom.functions.times import to_micros, seconds_between, utc_day
from martloom.operators.skew import lookup_join
from martloom.operators.sliding import aggregate_window_events
from martloom.plans import airline
from martloom.plans.report import measures
from martloom.sources.tables import Source, read_table

MAX_WAIT = dt.timedelta(hours=4)
_DAYS_PER_WEEK = 7


def route_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize cancellations and arrival delays per route, with the exact median and p90 delay.

    Percentiles are computed from a histogram of delays in whole seconds, so a busy route's flights
    are aggregated map-side and only its distinct delays are sorted.
    """
    flight_count = F.col("flights")
    measured_count = F.col("measured")
    delay = F.col("delay")
    delay_seconds = seconds_between("scheduled_arrival", "actual_arrival")
    arrival_delay = F.when(airline.has_arrived(), delay_seconds)
    histogram = (
        read_table(spark, source, "flights")
        .groupBy(*airline.ROUTE_KEYS, arrival_delay.alias("delay"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(airline.is_cancelled()).alias("cancelled"),
        )
        .withColumn("measured", F.when(delay.isNotNull(), flight_count))
    )
    window = Window.partitionBy(*airline.ROUTE_KEYS)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum(measured_count).over(window.orderBy(delay)),
            "all": F.sum(measured_count).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("all") * percent, delay))

    return cumulative.groupBy(*airline.ROUTE_KEYS).agg(
        F.sum(flight_count).alias("flights"),
        F.sum("cancelled").alias("cancelled"),
        sum_or_zero(measured_count).alias("measured"),
        sum_or_zero(F.when(delay > airline.LATE_AFTER_SECONDS, measured_count)).alias(
            "late"
        ),
        (F.sum(delay * measured_count) / F.sum(measured_count)).alias("mean_delay"),
        percentile(50).alias("median_delay"),
        percentile(90).alias("p90_delay"),
    )


def city_daily_departures(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily departures per city, with a seven-day moving average.

    Every city has a row for each day from the first to the last actual departure in the data.
    """
    airports = read_table(spark, source, "airports")
    daily_counts = (
        airline.with_city(measures.departures(spark, source), airports, "departure")
        .groupBy(
            F.col("departure_city").alias("city"),
            utc_day("actual_departure").alias("day"),
        )
        .agg(F.count("*").alias("departures"))
    )
    date_range = daily_counts.agg(F.sequence(F.min("day"), F.max("day"))).scalar()
    calendar = measures.read_cities(spark, source).withColumn("days", date_range)
    window = (
        Window.partitionBy("city").orderBy("day").rowsBetween(1 - _DAYS_PER_WEEK, 0)
    )
    moving_avg = F.when(
        F.count("*").over(window) == _DAYS_PER_WEEK, F.avg("departures").over(window)
    )
    return (
        calendar.select("city", F.explode("days").alias("day"))
        .join(daily_counts, ["city", "day"], "left")
        .fillna({"departures": 0})
        .withColumn("mean_7d", moving_avg)
    )


def onward_connections(
    spark: SparkSession,
    source: Source,
    shortest_wait: dt.timedelta = airline.MIN_PLANNED_LAYOVER,
    longest_wait: dt.timedelta = MAX_WAIT,
) -> DataFrame:
    """Summarize the onward connections available from each non-cancelled flight.

    An onward flight departs at least ``shortest_wait`` and less than ``longest_wait`` after the
    scheduled arrival. Flights back to the origin airport are excluded.
    """
    flights = read_table(spark, source, "flights").filter(~airline.is_cancelled())
    departures = flights.select(
        "departure_airport",
        "arrival_airport",
        F.unix_micros("scheduled_departure"),
        "flight_id",
    )
    arrivals = flights.select(
        F.col("arrival_airport").alias("place"),
        F.col("departure_airport").alias("label"),
        (F.unix_micros("scheduled_arrival") + to_micros(shortest_wait)).alias("time"),
        "flight_id",
    )
    window_starts = arrivals.drop("flight_id")
    onward_stats = aggregate_window_events(
        departures, window_starts, to_micros(longest_wait - shortest_wait)
    )
    return lookup_join(arrivals, onward_stats, window_starts.columns).select(
        "flight_id",
        F.col("events").alias("onward_flights"),
        F.col("labels").alias("onward_airports"),
        F.col("first_id").alias("next_flight_id"),
    )
