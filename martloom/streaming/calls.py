"""Monitor the API call stream for failures with no subsequent successful call."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martloom.functions.times import to_micros, micros_between
from martloom.operators.ordered import OrderedGroups, max_before
from martloom.operators.skew import lookup_join
from martloom.plans import responses
from martloom.scratch import materialize
from martloom.sinks.partitions import drop_partitions, finish_rewrite, upsert_partitions
from martloom.sinks.tables import append_to_table, ensure_table_layout, quote_identifier
from martloom.streaming.outputs import Output, create_empty_batch, for_each_batch

WEEK_COLUMN = "week"

_WEEK_MICROS = to_micros(dt.timedelta(weeks=1))
_REQUEST_KEY = ["endpoint", "inn"]


def _split_by_outcome(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split calls into failures and successes, in their table schemas. Weeks are epoch-based."""
    week = F.floor(F.unix_micros("fetched_at") / _WEEK_MICROS).alias(WEEK_COLUMN)
    succeeded = responses.is_successful().eqNullSafe(True)
    null_recovered_at = F.lit(None).cast("timestamp").alias("recovered_at")
    return (
        calls.filter(~succeeded).select("*", null_recovered_at, week),
        calls.filter(succeeded).select(*_REQUEST_KEY, "fetched_at", week),
    )


def _with_next_success(
    failures: DataFrame, successes: DataFrame, patience: dt.timedelta
) -> DataFrame:
    """Add ``next``, the request's next success time within ``patience``, using a reverse scan."""
    sort_columns = {
        "back": -F.unix_micros("fetched_at"),
        "succeeded": F.isnull("response_id"),
    }
    calls = failures.unionByName(
        successes.distinct(), allowMissingColumns=True
    ).withColumns(sort_columns)
    nearest = max_before(F.when(F.col("succeeded"), F.col("back")))
    scanned_df = (
        OrderedGroups.of(calls, _REQUEST_KEY, [*sort_columns, "response_id"])
        .scan(nearest=nearest)
        .rows()
    )
    success_at = F.timestamp_micros(-F.col("nearest"))
    recovered_at = F.when(
        micros_between("fetched_at", success_at) <= to_micros(patience), success_at
    )
    return scanned_df.filter(~F.col("succeeded")).select(
        *failures.columns, recovered_at.alias("next")
    )


def track_recoveries(
    log: DataFrame,
    output: Output,
    patience: dt.timedelta = dt.timedelta(weeks=1),
    lateness: dt.timedelta = dt.timedelta(days=30),
) -> StreamingQuery:
    """Upsert failed calls with ``recovered_at``, the request's next success within ``patience``.

    The only state is the ``<table>__successes`` table, whose partitions expire once they are more
    than ``lateness`` behind the latest call. Both tables are partitioned by ``week``, and each
    batch reads only the partitions around its own time range. Replays are idempotent because a
    recovery time can only move earlier.
    """
    spark = log.sparkSession
    state_table = f"{output.table}__successes"
    calls = log.select("response_id", *_REQUEST_KEY, "fetched_at", "http_status")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        event_micros = F.unix_micros("fetched_at")
        min_micros, max_micros = batch_df.agg(
            F.min(event_micros), F.max(event_micros)
        ).first()
        if min_micros is None:
            return
        week_range = (
            (min_micros - to_micros(patience)) // _WEEK_MICROS,
            (max_micros + to_micros(patience)) // _WEEK_MICROS,
        )
        request_keys = materialize(batch_df.select(_REQUEST_KEY).distinct(), "requests")

        def read_related_calls(table: str) -> DataFrame:
            pruned_df = spark.table(quote_identifier(table)).filter(
                F.col(WEEK_COLUMN).between(*week_range)
            )
            return lookup_join(pruned_df, request_keys, _REQUEST_KEY, "left_semi")

        finish_rewrite(spark, output.table)
        new_failures, new_successes = _split_by_outcome(batch_df)
        state_df = append_to_table(new_successes, state_table)
        failures = (
            read_related_calls(output.table)
            .withColumn("stored", F.lit(True))
            .unionByName(new_failures.withColumn("stored", F.lit(False)))
            .groupBy(*calls.columns, WEEK_COLUMN)
            .agg(
                F.min("recovered_at").alias("recovered_at"),
                F.bool_or("stored").alias("stored"),
            )
        )
        earliest_recovery = F.least("recovered_at", "next")
        changes = (
            _with_next_success(failures, read_related_calls(state_table), patience)
            .filter(
                ~F.col("stored") | ~earliest_recovery.eqNullSafe(F.col("recovered_at"))
            )
            .select(
                *calls.columns, earliest_recovery.alias("recovered_at"), WEEK_COLUMN
            )
        )
        upsert_partitions(
            materialize(changes, "changes"), output.table, ["response_id"]
        )
        expired_df = state_df.filter(
            F.col(WEEK_COLUMN) < (max_micros - to_micros(lateness)) // _WEEK_MICROS
        )
        drop_partitions(expired_df.select(WEEK_COLUMN).distinct(), state_table)

    for df, table in zip(
        _split_by_outcome(create_empty_batch(calls)),
        (output.table, state_table),
        strict=True,
    ):
        ensure_table_layout(df, table, [WEEK_COLUMN])
    return for_each_batch(calls, output, process_batch)
