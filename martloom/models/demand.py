"""Forecast daily departing passengers per city from a baseline level and weekly seasonality."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.times import utc_day, in_time_range
from martloom.plans import airline
from martloom.scratch import materialize
from martloom.sources.tables import Source, read_table

HISTORY_START = dt.date(2016, 8, 1)


def daily_demand(
    spark: SparkSession, source: Source, start: dt.date, end: dt.date
) -> DataFrame:
    """Count scheduled ``legs`` per departure city and day in a period, omitting days with none."""
    flights = read_table(spark, source, "flights").filter(
        in_time_range("scheduled_departure", start, end)
    )
    legs_per_flight = (
        airline.Legs(spark, source)
        .once()
        .groupBy("flight_id")
        .agg(F.count("*").alias("legs"))
    )
    airports = read_table(spark, source, "airports")
    return (
        airline.with_city(flights, airports, "departure")
        .join(legs_per_flight, "flight_id")
        .groupBy(
            F.col("departure_city").alias("city"),
            utc_day("scheduled_departure").alias("day"),
        )
        .agg(F.sum("legs").alias("legs"))
    )


def _weekday_factors(history: DataFrame, days: list[dt.date]) -> Column:
    """Return each weekday's demand relative to the daily mean across all cities, Monday first.

    Each weekday is smoothed with one extra day of mean demand to stabilize short histories.
    """
    daily_mean = F.sum("legs") / len(days)

    def compute_factor(weekday: int) -> Column:
        total = F.sum(F.when(F.weekday("day") == weekday, F.col("legs")).otherwise(0))
        return (total / daily_mean + 1) / (
            sum(day.weekday() == weekday for day in days) + 1
        )

    return history.agg(F.array(*map(compute_factor, range(7)))).scalar()


def forecast(
    history: DataFrame,
    history_start: dt.date,
    start: dt.date,
    days: int,
    expected: bool = False,
) -> DataFrame:
    """Compute each city's ``forecast`` for ``days`` days from its daily demand before ``start``.

    The default forecast is the median, which minimizes absolute error. It uses the Wilson-Hilferty
    approximation for a gamma distribution with the city's mean and variance. Passengers depart in
    whole flights, so demand in small cities is lumpy and the median is well below the mean. Set
    ``expected`` to use the mean instead if the forecasts will be summed.
    """
    history_dates = [
        history_start + dt.timedelta(n) for n in range((start - history_start).days)
    ]
    mean = F.sum("legs") / len(history_dates)
    relative_variance = F.sum(F.pow("legs", 2)) / len(history_dates) / mean**2 - 1
    median = mean * F.greatest(1 - relative_variance / 9, F.lit(0.0)) ** 3
    forecast_dates = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days - 1)))
    return (
        history.groupBy("city")
        .agg((mean if expected else median).alias("level"))
        .withColumn("factors", _weekday_factors(history, history_dates))
        .withColumn("day", F.explode(forecast_dates))
        .withColumn("forecast", F.col("level") * F.col("factors")[F.weekday("day")])
        .select("city", "day", "forecast")
    )


def forecast_city_demand(
    spark: SparkSession,
    source: Source,
    history_start: dt.date = HISTORY_START,
    start: dt.date = airline.FORECAST_START,
    days: int = 14,
    expected: bool = False,
) -> DataFrame:
    """Return forecasts and actuals for ``days`` days from ``start`` for each city with history."""
    end = start + dt.timedelta(days)
    demand = materialize(daily_demand(spark, source, history_start, end), "demand")
    return (
        forecast(
            demand.filter(F.col("day") < start), history_start, start, days, expected
        )
        .join(demand, ["city", "day"], "left")
        .select("city", "day", F.zeroifnull("legs").alias("actual"), "forecast")
    )
