"""Write streams to catalog tables with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martloom.scratch import scratch_path, temporary_scratch
from martloom.session import session_settings
from martloom.sinks.partitions import upsert_partitions
from martloom.sinks.tables import (
    ensure_table_database,
    ensure_table_layout,
    replace_table,
    quote_identifier,
)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Use on-disk state unless the session sets a provider, because most streams here never evict keys.
_STATE_STORE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Output:
    """Sink and trigger settings for a stream. A table and its checkpoint must stay paired.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes the available data and terminates. ``state_partitions`` and, for upserted tables,
    ``buckets`` are fixed by the first run. Choose ``buckets`` so each holds one or a few files.
    """

    table: str
    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None
    buckets: int = 16


def _configure_writer(writer: DataStreamWriter, output: Output) -> DataStreamWriter:
    trigger = (
        {"processingTime": output.interval}
        if output.interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", output.checkpoint).trigger(**trigger)


def _use_state_store_conf(
    spark: SparkSession, output: Output
) -> AbstractContextManager:
    """Temporarily apply state store settings. A query copies them at startup for its lifetime."""
    settings = (
        {}
        if _STATE_STORE_PROVIDER_KEY in spark.conf.getAll
        else dict(_STATE_STORE_CONF)
    )
    if output.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(output.state_partitions)
    return session_settings(spark, settings)


def append_stream(
    df: DataFrame, output: Output, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a table, using the file sink's commit log for exactly-once writes."""
    ensure_table_database(df.sparkSession, output.table)
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = (
        _configure_writer(rebalanced_df.writeStream, output)
        .format("parquet")
        .partitionBy(*partition_by)
    )
    with _use_state_store_conf(df.sparkSession, output):
        return writer.toTable(quote_identifier(output.table))


def create_empty_batch(df: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with the stream's schema."""
    return df.sparkSession.createDataFrame([], df.schema).limit(0)


def for_each_batch(
    df: DataFrame, output: Output, handler: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch of new or updated rows. Batches may be replayed.

    Each batch is materialized first, so it can be reread and its size and hot keys are known.
    Its scratch files, including any written by ``handler``, are deleted afterwards.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            path = scratch_path(spark, "batch")
            batch_df.write.parquet(path)
            handler(spark.read.schema(batch_df.schema).parquet(path), batch_id)

    writer = (
        _configure_writer(df.writeStream, output)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    with _use_state_store_conf(spark, output):
        return writer.start()


def upsert_stream(
    df: DataFrame,
    output: Output,
    keys: Sequence[str],
    *,
    version: Sequence[str] = (),
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Upsert one row per key: the highest ``version`` if given, otherwise the last row emitted.

    The table is partitioned by a hash of the key, stored in a trailing ``bucket_of_<buckets>``
    column. Each batch is transformed by ``prepare`` and rewrites only the affected buckets. An
    existing table is updated if it has this layout and rejected otherwise.
    """
    bucket_column = f"bucket_of_{output.buckets}"

    def prepare_and_bucket(batch_df: DataFrame) -> DataFrame:
        return prepare(batch_df).withColumn(
            bucket_column, F.pmod(F.hash(*keys), F.lit(output.buckets))
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and not version:
            # A new checkpoint starts with empty state, so discard aggregates from a previous one.
            replace_table(
                prepare_and_bucket(batch_df), output.table, partition_by=[bucket_column]
            )
        else:
            upsert_partitions(prepare_and_bucket(batch_df), output.table, keys, version)

    ensure_table_layout(
        prepare_and_bucket(create_empty_batch(df)), output.table, [bucket_column]
    )
    return for_each_batch(df, output, upsert_batch)
