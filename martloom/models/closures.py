"""Predict the probability that a company is closing or closed from risk scores and financials."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.numbers import clamp
from martloom.models.store import (
    positive_probability,
    save_and_reload,
    prepare_training_set,
)
from martloom.plans.companies import read_identified_companies, latest_value
from martloom.scratch import materialize
from martloom.sources.tables import Source

# The company register's overall risk grades, from low to high.
RISK_GRADES = ("Низкий риск", "Средний риск", "Высокий риск")

# Status columns are excluded to prevent target leakage.
_INPUT_COLUMNS = (
    "overall_risk",
    "financial_risk_index",
    "due_diligence_index",
    "active_enforcements",
    "credit_limit",
    "revenue_2019",
    "revenue_2021",
)


def load_company_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Load each company's latest model inputs, with ``closed`` set if any version is inactive."""
    inputs = [latest_value(name).alias(name) for name in _INPUT_COLUMNS]
    companies = read_identified_companies(spark, source).groupBy("inn")
    return companies.agg(F.bool_or(~F.col("is_active")).alias("closed"), *inputs)


def _with_features(companies: DataFrame) -> DataFrame:
    """Add ``features``, with null indicators so the model learns the effect of missing values."""

    def asinh_scale(name: str) -> Column:
        return F.asinh(F.col(name).cast("double"))

    numeric_features = [
        F.col("financial_risk_index") / 50 - 1,
        F.col("due_diligence_index") / 50 - 1,
        asinh_scale("active_enforcements"),
        clamp(asinh_scale("revenue_2021") - asinh_scale("revenue_2019"), -2, 2),
        clamp(asinh_scale("credit_limit") - asinh_scale("revenue_2021"), -8, 2),
    ]
    features = [
        *map(F.zeroifnull, numeric_features),
        *map(F.isnull, numeric_features),
        *(F.col("overall_risk").eqNullSafe(grade) for grade in RISK_GRADES),
    ]
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return companies.withColumn("features", vector)


def train(companies: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on companies with a known closure status."""
    training_df = prepare_training_set(
        companies.withColumn("label", F.col("closed").cast("double"))
    )
    regression = LogisticRegression(family="binomial", regParam=0.05, tol=1e-4)
    return regression.fit(_with_features(training_df))


def score(model: LogisticRegressionModel, companies: DataFrame) -> DataFrame:
    """Return each company's closure ``probability`` and its actual status, if known."""
    scored = model.transform(_with_features(companies))
    return scored.select("inn", "closed", positive_probability())


def predict_closures(
    spark: SparkSession, source: Source, models: str | None = None
) -> DataFrame:
    """Train and save a model, then score companies with an unknown status.

    Companies whose tax id ends in 0 or 1 are held out of training and also scored, so the model
    can be evaluated on every run.
    """
    companies = materialize(load_company_attributes(spark, source), "company_traits")
    should_score = F.isnull("closed") | F.right("inn", F.lit(1)).isin("0", "1")
    model = save_and_reload(spark, train(companies.filter(~should_score)), models)
    return score(model, companies.filter(should_score))
