"""Passenger segmentation by booking count, leg count and total spend."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.numbers import sum_money, sum_or_zero
from martloom.plans import airline
from martloom.plans.passengers import aggregate_passenger_totals
from martloom.scratch import materialize
from martloom.sources.tables import Source, read_table

# Grid cell width, in standard deviations.
_CELL_SIZE = 0.05


def with_segments(
    df: DataFrame, feature_cols: Sequence[str], segments: int
) -> DataFrame:
    """Add a k-means ``segment`` based on the standardized logarithms of non-negative features.

    Rows are first binned into a fine grid whose size doesn't grow with the row count. K-means is
    fitted on the weighted cells, and the rows are read again only for cluster assignment.
    """
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in feature_cols
    ]
    stats = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    if not any(stddev for _, stddev in stats):
        return df.withColumn("segment", F.lit(0))
    cells = df.groupBy(
        *(F.floor(feature / _CELL_SIZE) for feature in scaled_features)
    ).agg(
        array_to_vector(F.array(*map(F.avg, scaled_features))).alias("features"),
        F.count("*").alias("weight"),
    )
    # The default k-means|| init favors outliers and would waste a cluster on a placeholder ID.
    kmeans = KMeans(
        k=segments, weightCol="weight", initMode="random", maxIter=99, tol=0.01, seed=1
    )
    model = kmeans.fit(materialize(cells, "cells"))
    predictions = model.transform(
        df.withColumn("features", array_to_vector(F.array(*scaled_features)))
    )
    return predictions.select(*df.columns, F.col("prediction").alias("segment"))


def passenger_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Return each passenger's booking count, leg count, total spend and resulting segment."""
    ticket_fares = airline.Legs(spark, source).fares_per_ticket()
    activity = aggregate_passenger_totals(
        read_table(spark, source, "tickets"),
        ticket_fares,
        sum_or_zero("legs").alias("legs"),
        sum_money("fares").alias("spent"),
    )
    return with_segments(
        materialize(activity, "activity"), ["bookings", "legs", "spent"], segments
    )
