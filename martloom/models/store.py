"""Shared helpers for materializing training data, saving models and extracting predictions."""

import time
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.scratch import materialize_and_count, scratch_path, unique_name

M = TypeVar("M", bound=Model)


def prepare_training_set(df: DataFrame) -> DataFrame:
    """Materialize training data for repeated passes. Raise ``ValueError`` if it is empty."""
    materialized, row_count = materialize_and_count(df, "training")
    if not row_count:
        raise ValueError("There are no rows with a known outcome to learn from")
    return materialized


def save_and_reload(spark: SparkSession, model: M, model_dir: str | None) -> M:
    """Save a model as a new timestamped version in ``model_dir`` and return the reloaded copy.

    Scoring with the reloaded copy guarantees that the scores come from the saved model. Earlier
    versions are retained. If no directory is given, the scratch directory is used.
    """
    version = unique_name(time.strftime("%Y%m%dT%H%M%S", time.gmtime()))
    path = f"{model_dir or scratch_path(spark, 'model')}/{version}"
    model.write().session(spark).save(path)
    return type(model).read().session(spark).load(path)


def positive_probability() -> Column:
    """Return a binary classifier's probability for the positive class (label 1)."""
    return vector_to_array(F.col("probability"))[1].alias("probability")
