"""Predict the probability of a late departure from features known when a flight is scheduled."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.times import (
    timestamp_literal,
    micros_between,
    utc_day,
    utc_hour,
)
from martloom.models.store import (
    positive_probability,
    save_and_reload,
    prepare_training_set,
)
from martloom.plans.airline import FORECAST_START, LATE_AFTER_SECONDS
from martloom.sources.tables import Source, read_table

_FEATURE_COLUMNS = ("time_of_day", "weekday", "departure_airport", "aircraft_code")
# L2 regularization strength. It doesn't scale with the dataset size, so it only matters for
# airports and aircraft with few flights.
_PRIOR_PRECISION = 3.0


def _is_late() -> Column:
    delay = micros_between("scheduled_departure", "actual_departure")
    return (delay > LATE_AFTER_SECONDS * 1_000_000).alias("late")


def _with_time_features(flights: DataFrame) -> DataFrame:
    return flights.withColumns(
        {
            "time_of_day": (utc_hour("scheduled_departure") - 12) / 6,
            "weekday": F.weekday(utc_day("scheduled_departure")).cast("string"),
        }
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed ``features``. No vocabulary is needed, and null or unseen codes have no effect."""
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=2**13
    )
    return hasher.transform(df)


def train(flights: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on departed flights.

    Flights with the same features and label are aggregated into weighted rows first, so the
    training set doesn't grow with the number of flights.
    """
    training_df = prepare_training_set(
        _with_time_features(flights.dropna(subset="actual_departure"))
        .groupBy(*_FEATURE_COLUMNS, _is_late().cast("double").alias("label"))
        .agg(F.count("*").alias("flights"))
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="flights",
        regParam=_PRIOR_PRECISION / training_df.agg(F.sum("flights")).first()[0],
        standardization=False,
        tol=1e-4,
    )
    return regression.fit(_with_features(training_df))


def score(model: LogisticRegressionModel, flights: DataFrame) -> DataFrame:
    """Return each flight's ``probability`` of departing late and the actual outcome, if known."""
    scored = model.transform(_with_features(_with_time_features(flights)))
    return scored.select("flight_id", _is_late(), positive_probability())


def predict_delays(
    spark: SparkSession,
    source: Source,
    models: str | None = None,
    start: dt.date = FORECAST_START,
) -> DataFrame:
    """Train on the flights scheduled before ``start``, save the model, and score the later ones."""
    flights = read_table(spark, source, "flights")
    is_historical = F.col("scheduled_departure") < timestamp_literal(start)
    return score(
        save_and_reload(spark, train(flights.filter(is_historical)), models),
        flights.filter(~is_historical),
    )
