"""Skew-tolerant stream-stream join, for streams in which any join key may become hot.

Spark's built-in stream-stream join permanently assigns each key to one task. This module buffers
rows in tables instead and runs a batch join per micro-batch, detecting and salting its hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martloom.operators.sizes import is_broadcastable
from martloom.operators.skew import lookup_join
from martloom.scratch import materialize
from martloom.sinks.partitions import overwrite_partitions
from martloom.sinks.tables import ensure_table_layout, replace_table, quote_identifier
from martloom.streaming.outputs import Output, create_empty_batch, for_each_batch

BATCH_COLUMN = "batch_number"

_SIDE_COLUMN = "__side"
_MATCHED_COLUMN = "__found"


def _tag_join_side(rows: DataFrame, side: str) -> DataFrame:
    return rows.select(F.lit(side).alias(_SIDE_COLUMN), F.struct("*").alias(side))


def _select_join_side(batch_df: DataFrame, side: str) -> DataFrame:
    """Select one side of a materialized batch. Parquet statistics prune the other side's files."""
    return batch_df.filter(F.col(_SIDE_COLUMN) == side).select(f"{side}.*")


def _join_and_split_unmatched(
    fact_df: DataFrame, dim_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the joined rows and the unmatched facts, both from a single left join."""
    fact_keys = fact_df.select(key).distinct()
    if is_broadcastable(fact_keys):
        # A left join can't broadcast its left side, so prefilter to avoid a full dimension shuffle.
        dim_df = dim_df.join(fact_keys, key, "left_semi")
    flagged_dim_df = dim_df.withColumn(_MATCHED_COLUMN, F.lit(True))
    joined_df = materialize(lookup_join(fact_df, flagged_dim_df, key, "left"), "joined")
    is_matched = F.col(_MATCHED_COLUMN).isNotNull()
    return joined_df.filter(is_matched).drop(_MATCHED_COLUMN), joined_df.filter(
        ~is_matched
    ).select(fact_df.columns)


def append_joined_facts(
    fact_df: DataFrame, dim_df: DataFrame, key: str, output: Output
) -> StreamingQuery:
    """Append each fact joined to its unique dimension row on ``key``, once both have arrived.

    Dimension rows are stored in ``<table>__known`` and early-arriving facts in ``<table>__early``.
    All three tables are partitioned by ``batch_number``. Each batch reads only earlier partitions
    and overwrites its own, so replays are idempotent.
    """
    spark = fact_df.sparkSession
    dim_table = f"{output.table}__known"
    early_fact_table = f"{output.table}__early"

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def read_prior_batches(table: str) -> DataFrame:
            return (
                spark.table(quote_identifier(table))
                .filter(F.col(BATCH_COLUMN) < batch_id)
                .drop(BATCH_COLUMN)
            )

        new_fact_df = _select_join_side(batch_df, "fact")
        new_dim_df = _select_join_side(batch_df, "keyed")
        matched_df, unmatched_df = _join_and_split_unmatched(
            new_fact_df, read_prior_batches(dim_table).union(new_dim_df), key
        )
        output_df = matched_df.union(
            lookup_join(read_prior_batches(early_fact_table), new_dim_df, key)
        )
        for table, df in {
            output.table: output_df,
            early_fact_table: unmatched_df,
            dim_table: new_dim_df,
        }.items():
            df = with_batch_id(df, batch_id).select(
                spark.table(quote_identifier(table)).columns
            )
            if batch_id == 0:
                replace_table(df, table, partition_by=[BATCH_COLUMN])
            else:
                overwrite_partitions(df, table)

    empty_fact_df = create_empty_batch(fact_df)
    empty_dim_df = create_empty_batch(dim_df)
    layouts = {
        output.table: empty_fact_df.join(empty_dim_df, key),
        early_fact_table: empty_fact_df,
        dim_table: empty_dim_df,
    }
    for table, df in layouts.items():
        ensure_table_layout(with_batch_id(df, 0), table, [BATCH_COLUMN])
    combined_df = _tag_join_side(fact_df, "fact").unionByName(
        _tag_join_side(dim_df, "keyed"), allowMissingColumns=True
    )
    return for_each_batch(combined_df, output, process_batch)
