"""Graph analysis of the flight network. Flights are aggregated to routes to shrink the graph."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.times import to_epoch_micros, timestamp_literal, to_micros
from martloom.operators.graphs import (
    compute_earliest_arrivals,
    compute_hop_distances,
    find_missing_pairs,
)
from martloom.operators.pagerank import pagerank
from martloom.plans import airline
from martloom.plans.report import measures
from martloom.sources.tables import Source, read_table

JOURNEY_START = dt.datetime(2016, 9, 13, tzinfo=dt.UTC)


def city_hop_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum number of flights between each pair of cities, or null if unreachable."""
    reachable_pairs = compute_hop_distances(measures.city_routes(spark, source))
    unreachable_pairs = find_missing_pairs(
        measures.read_cities(spark, source), reachable_pairs.drop("hops")
    )
    return reachable_pairs.unionByName(
        unreachable_pairs, allowMissingColumns=True
    ).toDF("city1", "city2", "hops")


def airport_hub_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by their number of completed flights."""
    airports = read_table(spark, source, "airports")
    routes = (
        measures.completed_flights(spark, source).groupBy(*airline.ROUTE_KEYS).count()
    )
    valid_routes = airline.with_cities(routes, airports).select(
        *airline.ROUTE_KEYS, "count"
    )
    return pagerank(airports.select("airport_code"), valid_routes).toDF(
        "airport_code", "score"
    )


def earliest_arrivals(
    spark: SparkSession,
    source: Source,
    city: str = measures.HOME_CITY,
    start: dt.datetime = JOURNEY_START,
    layover: dt.timedelta = airline.MIN_PLANNED_LAYOVER,
) -> DataFrame:
    """Return the earliest scheduled arrival at each airport, starting from ``city`` at ``start``.

    The search tracks the time at which a passenger is ready for the next departure: ``start`` at
    the origin city's airports, and ``layover`` after arrival everywhere else.
    """
    airports = read_table(spark, source, "airports")
    start_micros = to_epoch_micros(start)
    is_origin = F.col("city") == city
    departure_micros = F.unix_micros("scheduled_departure")
    connections = (
        read_table(spark, source, "flights")
        .filter(
            airline.is_flyable()
            & (F.col("scheduled_departure") >= timestamp_literal(start))
        )
        .select(
            *airline.ROUTE_KEYS,
            departure_micros,
            F.unix_micros("scheduled_arrival") + to_micros(layover)
        )
    )
    origins = airports.filter(is_origin).select(
        "airport_code", F.lit(start_micros).cast("bigint")
    )
    ready_times = compute_earliest_arrivals(connections, origins).toDF(
        "airport_code", "ready"
    )
    arrival_micros = F.when(is_origin, F.col("ready")).otherwise(
        F.col("ready") - to_micros(layover)
    )
    return airports.join(ready_times, "airport_code", "left").select(
        "airport_code", F.timestamp_micros(arrival_micros).alias("earliest_arrival")
    )
