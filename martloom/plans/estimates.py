"""Approximate metrics from bounded-size sketches, which merge map-side regardless of key skew."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.times import utc_day
from martloom.operators.combine import union_all
from martloom.operators.profile import find_frequent_values
from martloom.plans import airline
from martloom.plans.report import measures
from martloom.scratch import materialize
from martloom.session import session_settings, run_concurrently
from martloom.sources.tables import Source, read_table

# 2**14 HyperLogLog registers give a standard error of 0.8% in a sketch of at most 16 KB.
_SKETCH_BITS = 14
# Maximum rank error of an approximate quantile, as a fraction of the group size.
_RANK_ERROR = 0.001
_SKETCHES_PER_TASK = 4096

KEY_COLUMNS = (
    "ticket_flights.flight_id",
    "tickets.passenger_id",
    "flights.departure_airport",
)


def _passenger_sketch() -> Column:
    # Hash the id first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("passenger_id"), _SKETCH_BITS)


def _run_sketch_aggregation(aggregation: DataFrame) -> DataFrame:
    """Materialize a sketch aggregation, raising Spark's 128-group sort-based fallback threshold.

    The fallback guards against unbounded aggregation buffers, but sketches have a bounded size.
    """
    conf_overrides = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            _SKETCHES_PER_TASK
        )
    }
    with session_settings(aggregation.sparkSession, conf_overrides):
        return materialize(aggregation, "estimates")


def _read_passenger_legs(
    spark: SparkSession, source: Source, flights: DataFrame
) -> DataFrame:
    """Read the legs on ``flights`` that have a non-null passenger id, keeping duplicates."""
    tickets = (
        read_table(spark, source, "tickets")
        .select("ticket_no", "passenger_id")
        .dropna()
    )
    legs = airline.Legs(spark, source)
    return legs.on_flights(
        legs.of_tickets(legs.repeated(), tickets).drop("ticket_no"), flights
    )


def route_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each route's exact leg row count and approximate distinct passenger count."""
    flights = read_table(spark, source, "flights").select(
        "flight_id", *airline.ROUTE_KEYS
    )
    passenger_count = F.hll_sketch_estimate(_passenger_sketch())
    legs_by_route = _read_passenger_legs(spark, source, flights).groupBy(
        *airline.ROUTE_KEYS
    )
    return _run_sketch_aggregation(
        legs_by_route.agg(
            F.count("*").alias("legs"), passenger_count.alias("passengers")
        )
    )


def build_daily_passenger_sketches(spark: SparkSession, source: Source) -> DataFrame:
    """Build one mergeable HLL ``sketch`` per day of the passengers on completed flights."""
    day = utc_day("actual_departure").alias("day")
    flights = (
        measures.completed_flights(spark, source).select("flight_id", day).dropna()
    )
    legs_by_day = _read_passenger_legs(spark, source, flights).groupBy("day")
    return legs_by_day.agg(_passenger_sketch().alias("sketch"))


def estimate_rolling_passengers(
    sketches: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct passengers per day and per trailing ``window_days`` from daily sketches."""
    current_day_sketch = F.when(F.col("age") == 0, F.col("sketch"))
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.min("age").alias("youngest"),
            F.hll_sketch_estimate(F.hll_union_agg(current_day_sketch, True)).alias(
                "passengers_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"passengers_{window_days}d"
            ),
        )
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def fare_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fares per departure airport and fare class."""
    flights = read_table(spark, source, "flights").select(
        "flight_id", "departure_airport"
    )
    legs = airline.Legs(spark, source)
    fares = legs.stored.select("flight_id", "fare_conditions", "amount").dropna(
        subset="amount"
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "amount", [p / 100 for p in percentiles], int(1 / _RANK_ERROR)
    )
    return _run_sketch_aggregation(
        legs.on_flights(fares, flights)
        .groupBy("departure_airport", "fare_conditions")
        .agg(
            F.count("*").alias("legs"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def hot_keys(spark: SparkSession, source: Source, share: float = 0.01) -> DataFrame:
    """Find values that make up at least ``share`` of a key column, such as placeholders or hubs."""

    def find_column_hot_keys(qualified_name: str) -> DataFrame:
        table, column_name = qualified_name.split(".")
        return find_frequent_values(
            read_table(spark, source, table), column_name, share
        ).select(
            F.lit(qualified_name).alias("column_name"),
            F.col("value").cast("string"),
            F.col("occurrences").alias("estimate"),
        )

    return union_all(run_concurrently(spark, find_column_hot_keys, KEY_COLUMNS))
