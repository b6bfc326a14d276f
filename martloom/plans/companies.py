"""Plans for the company register, a wide, keyless table that may hold many versions per company."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.operators.columns import rename_columns
from martloom.operators.profile import profile_columns
from martloom.operators.ranking import latest_per_key, top_per_group
from martloom.plans.staging_names import STAGING_NAMES
from martloom.sources.tables import Source, read_table

REVENUE_YEARS = range(2015, 2022)
TAX_YEARS = range(2017, 2022)

VERSION_ORDER = ("update_date", "guid", "company_name", "head_name", "revenue_2021")


def read_identified_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Read the register, trim the tax id (``inn``) and drop rows where it is null or empty."""
    trimmed = read_table(spark, source, "companies").withColumn("inn", F.trim("inn"))
    return trimmed.filter(F.col("inn") != "")


def latest_value(column_name: str) -> Column:
    """Aggregate a column to its value at the latest ``update_date``, taking the maximum on ties."""
    return F.max(F.struct("update_date", column_name))[column_name]


def staged_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full register with staging column names."""
    return rename_columns(read_table(spark, source, "companies"), STAGING_NAMES)


def read_current_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read the latest record per company, with staging column names and a ``versions`` count."""
    version_count = F.count("*").alias("versions")
    latest_records = latest_per_key(
        read_identified_companies(spark, source), ["inn"], VERSION_ORDER, version_count
    )
    return rename_columns(latest_records, STAGING_NAMES)


def yearly_financials(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot revenue and taxes by company and year, adding the year-over-year revenue ratio."""
    metric_columns = [f"revenue_{year}" for year in REVENUE_YEARS] + [
        f"taxes_{year}" for year in TAX_YEARS
    ]

    def get_metric(metric: str, year: int) -> Column:
        return (
            F.col(f"{metric}_{year}")
            if f"{metric}_{year}" in metric_columns
            else F.lit(None)
        )

    def build_year_struct(year: int) -> Column:
        revenue = get_metric("revenue", year)
        previous_revenue = get_metric("revenue", year - 1).cast("double")
        return F.struct(
            F.lit(year).alias("year"),
            revenue.alias("revenue"),
            get_metric("taxes", year).alias("taxes"),
            F.when(previous_revenue > 0, revenue / previous_revenue).alias("growth"),
        )

    return (
        read_identified_companies(spark, source)
        .groupBy("inn")
        .agg(*(latest_value(name).alias(name) for name in metric_columns))
        .select("inn", F.inline(F.array(*map(build_year_struct, REVENUE_YEARS))))
        .dropna(how="all", subset=["revenue", "taxes"])
    )


def industry_leaders(
    spark: SparkSession, source: Source, year: int = 2021, count: int = 5
) -> DataFrame:
    """Return the top ``count`` companies by revenue per region and industry, with market share."""
    versions = read_identified_companies(spark, source).select(
        "inn",
        "update_date",
        F.col(f"revenue_{year}").alias("revenue"),
        F.col("okato_region_code").alias("region"),
        F.col("main_okved_code").alias("industry"),
    )
    market_keys = ["region", "industry"]
    latest_records = latest_per_key(
        versions, ["inn"], ["update_date", "revenue", *market_keys]
    )
    eligible_companies = latest_records.filter(F.col("revenue") > 0).dropna(
        subset=market_keys
    )
    market_totals = eligible_companies.groupBy(market_keys).agg(
        F.sum("revenue").cast("double").alias("total")
    )
    return (
        top_per_group(
            eligible_companies, market_keys, [F.desc("revenue"), "inn"], count
        )
        .join(market_totals, market_keys)
        .withColumn("share", F.col("revenue") / F.col("total"))
        .select(*market_keys, "place", "inn", "revenue", "share")
    )


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each register column: null, distinct and blank counts, and maximum string length."""
    return profile_columns(read_table(spark, source, "companies"))
