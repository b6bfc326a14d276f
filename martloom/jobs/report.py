"""Job that publishes the airline report."""

from pyspark.sql import DataFrame, SparkSession

from martloom.plans.airline import AIRLINE_TABLES
from martloom.plans.report.questions import all_answers
from martloom.scratch import create_scratch_database, scratch_table
from martloom.sinks.tables import replace_table
from martloom.sources.tables import Source, register_external_tables


def publish_answers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute the 21 report answers from six warehouse tables and overwrite the target table.

    Tables are resolved by name in ``source``; use ``catalog_source`` to read from a database.
    If ``source`` is a directory, its tables are registered as external tables without copying data.
    """
    if isinstance(source, str):
        source = register_external_tables(
            spark, source, create_scratch_database(spark), AIRLINE_TABLES
        )
    return replace_table(
        all_answers(spark, source), target or scratch_table(spark, "answers")
    )
