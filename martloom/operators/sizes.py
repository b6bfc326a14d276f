"""Size checks based on file and table statistics. No data is read; unknown sizes count as large."""

from pyspark.sql import DataFrame

from martloom.session import get_shuffle_partitions


def _get_broadcast_threshold(df: DataFrame) -> int:
    """The bytes that the session lets one task hold: ``spark.sql.autoBroadcastJoinThreshold``."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether the total size of all inputs to ``df`` is within the broadcast threshold."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        inputs.apply(index).stats().sizeInBytes() for index in range(inputs.size())
    )
    return sum(int(str(size)) for size in sizes) <= _get_broadcast_threshold(df)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` qualifies it for a broadcast join."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a table with unique keys if its shuffle partitions are small.

    This avoids sorting the larger side. Bigger tables keep the sort-merge join, which can spill
    to disk, and smaller ones are broadcast by Spark.
    """
    if is_small(df):
        return df
    threshold = _get_broadcast_threshold(df)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    use_hash_join = threshold < _estimate_size_bytes(df) <= threshold * num_partitions
    return df.hint("shuffle_hash") if use_hash_join else df


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores so expensive work does not run in one task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, *keys) if is_small(df) else df
