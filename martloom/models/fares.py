"""Predict a leg's fare from its fare class, duration and booking lead time."""

import datetime as dt
import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.numbers import clamp, divide_truncating
from martloom.functions.times import SECONDS_PER_DAY, timestamp_literal, seconds_between
from martloom.models.store import save_and_reload, prepare_training_set
from martloom.plans import airline
from martloom.plans.sales import read_ticket_booking_dates
from martloom.scratch import materialize
from martloom.sources.tables import Source, read_table

FARE_CLASSES = ("Economy", "Comfort", "Business")

_FEATURE_COLUMNS = ("fare_conditions", "minutes", "days_ahead")
_MAX_FARE = 1e8


def build_priced_legs(
    legs: airline.Legs, flights: DataFrame, booking_dates: DataFrame
) -> DataFrame:
    """Return the deduplicated legs on ``flights`` with their amount and feature columns."""
    minutes = divide_truncating(
        seconds_between("scheduled_departure", "scheduled_arrival"), 60
    )
    schedule = flights.select(
        "flight_id", "scheduled_departure", minutes.alias("minutes")
    )
    scheduled_legs = legs.on_flights(
        legs.repeated("fare_conditions", "amount"), schedule
    )
    booked_legs = legs.of_tickets(
        legs.by_ticket(scheduled_legs).distinct(), booking_dates, "left"
    )
    days_ahead = divide_truncating(
        seconds_between("book_date", "scheduled_departure"), SECONDS_PER_DAY
    )
    return booked_legs.withColumn("days_ahead", days_ahead)


def _with_features(legs: DataFrame) -> DataFrame:
    """Add the ``features`` vector for predicting log fare, as fare factors are multiplicative."""
    log_duration = F.log(clamp(F.col("minutes"), 10, 24 * 60))
    days_ahead = F.when(F.col("days_ahead") < 0, 0).otherwise(F.col("days_ahead"))
    features = [
        *(
            F.col("fare_conditions").eqNullSafe(fare_class)
            for fare_class in FARE_CLASSES
        ),
        log_duration,
        log_duration**2,
        days_ahead.isNull(),
        *(F.zeroifnull(F.exp(-days_ahead / scale)) for scale in (3, 10, 30)),
    ]
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return legs.withColumn("features", vector)


def train(legs: DataFrame) -> LinearRegressionModel:
    """Fit a log-linear model. Pre-aggregating legs with equal features doesn't change the fit."""
    log_fare = F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0)))
    aggregated = (
        legs.dropna(subset="amount")
        .groupBy(*_FEATURE_COLUMNS)
        .agg(F.avg(log_fare).alias("label"), F.count("*").alias("legs"))
    )
    regression = LinearRegression(weightCol="legs", solver="normal", regParam=1e-6)
    return regression.fit(_with_features(prepare_training_set(aggregated)))


def score(model: LinearRegressionModel, legs: DataFrame) -> DataFrame:
    """Return each leg's ``predicted`` fare and actual amount. The amount is not a model input."""
    predicted = F.expm1(clamp(F.col("prediction"), 0.0, math.log(_MAX_FARE)))
    scored = model.transform(_with_features(legs))
    return scored.select(
        "ticket_no", "flight_id", "amount", predicted.alias("predicted")
    )


def predict_fares(
    spark: SparkSession,
    source: Source,
    models: str | None = None,
    start: dt.date = airline.FORECAST_START,
) -> DataFrame:
    """Train on the legs scheduled before ``start``, save the model, and score the later legs."""
    flights = read_table(spark, source, "flights")
    legs = airline.Legs(spark, source)
    booking_dates = materialize(
        read_ticket_booking_dates(spark, source), "booking_dates"
    )
    is_training = F.col("scheduled_departure") < timestamp_literal(start)
    model = save_and_reload(
        spark,
        train(build_priced_legs(legs, flights.filter(is_training), booking_dates)),
        models,
    )
    return score(
        model, build_priced_legs(legs, flights.filter(~is_training), booking_dates)
    )
