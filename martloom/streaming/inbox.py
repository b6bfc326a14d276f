"""Streaming source for Parquet files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from martloom.sources.schemas import SCHEMAS


def read_table_stream(
    spark: SparkSession, input_dir: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a warehouse table's files as a stream, using its declared schema.

    ``max_files_per_trigger`` bounds the size of each micro-batch when processing a backlog.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(input_dir)
