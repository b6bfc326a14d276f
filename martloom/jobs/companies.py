"""Jobs that build tables from the company register."""

from pyspark.sql import DataFrame, SparkSession

from martloom.plans.companies import (
    VERSION_ORDER,
    read_current_records,
    staged_companies,
)
from martloom.plans.dossiers import merge_company_records
from martloom.plans.staging_names import STAGING_NAMES
from martloom.scratch import scratch_table
from martloom.sinks.tables import replace_orc_table, replace_table
from martloom.sources.tables import Source


def stage_register(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replace an ORC table with the full register, using the staging column names."""
    target = target or scratch_table(spark, "staged_companies")
    return replace_orc_table(staged_companies(spark, source), target)


def publish_current_records(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replace a table with the latest record for each company.

    Returns ``inn``, the columns used to rank versions, and the version count.
    """
    target = target or scratch_table(spark, "current_companies")
    order_columns = [STAGING_NAMES.get(name, name) for name in VERSION_ORDER]
    saved_df = replace_table(read_current_records(spark, source), target)
    return saved_df.select("inn", *order_columns, "versions")


def publish_company_mart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replace a table with one record per company, merged from the register and the service."""
    target = target or scratch_table(spark, "company_mart")
    return replace_table(merge_company_records(spark, source), target)
