"""Hot key detection and skew-aware joins."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.text import column
from martloom.operators.sizes import hint_hash_join, is_broadcastable, is_small
from martloom.session import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 32
_SALT = "__salt"
_UNHASHABLE = re.compile(r"\b(map<|variant\b)")


class HotKeys:
    """The keys of a table that would each fill at least half a shuffle partition.

    Hot keys are detected lazily by counting rows per hash bucket of the key. This scans the key
    columns once, shuffles only the counts, and collects at most two rows per partition. The few
    keys that share a bucket with a hot key are also treated as hot, which does not affect
    results. Small tables are treated as having no hot keys.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self._rows = rows
        self._partitions = get_shuffle_partitions(rows.sparkSession)
        self._bucket = F.pmod(
            F.xxhash64(*keys), F.lit(_BUCKETS_PER_PARTITION * self._partitions)
        )

    @cached_property
    def _shares(self) -> dict[int, float]:
        if self._rows.isStreaming or is_small(self._rows):
            return {}
        counts_df = self._rows.groupBy(self._bucket.alias("bucket")).count()
        share = F.col("count") / counts_df.agg(F.sum("count")).scalar()
        shares_df = counts_df.select("bucket", share.alias("share"))
        return dict(
            shares_df.filter(F.col("share") >= 0.5 / self._partitions).collect()
        )

    def __bool__(self) -> bool:
        return bool(self._shares)

    def contains(self) -> Column:
        """Return a hot key predicate, valid for any table with the same key columns and types."""
        return self._bucket.isin(list(self._shares))

    def pieces(self) -> Column:
        """Return the salt count for a row's key, targeting about a quarter partition per salt.

        Counts are powers of two, so each row needs only a few checks however many keys are hot.
        """
        buckets_by_salt_count = defaultdict(list)
        for bucket, share in self._shares.items():
            buckets_by_salt_count[
                2 ** round(math.log2(4 * share * self._partitions))
            ].append(bucket)
        cases = (
            F.when(self._bucket.isin(buckets), count)
            for count, buckets in buckets_by_salt_count.items()
        )
        return F.coalesce(*cases, F.lit(1))


def salted_join(
    fact_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    salt_count: Column,
    how: str = "inner",
) -> DataFrame:
    """Join by salting ``fact_df`` ``salt_count`` ways and replicating ``other_df`` for each salt.

    The salt depends on row content and never on row order, so a task retried after executor loss
    sends each row to the same partition as before.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join can't keep the unmatched rows of both sides: {how!r}"
        )
    for key in join_keys:
        if fact_df.schema[key].simpleString() != other_df.schema[key].simpleString():
            raise TypeError(f"The join key {key!r} must have one type on both sides")
    # Include the input partition ID in the hash so that duplicate rows are also distributed.
    hashable_cols = (
        column(name) for name, dtype in fact_df.dtypes if not _UNHASHABLE.search(dtype)
    )
    salted_df = fact_df.withColumn(
        _SALT, F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), salt_count)
    )
    replicated_df = other_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT)


def skewed_join(
    fact_df: DataFrame,
    other_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join two DataFrames, handling skewed join keys in ``fact_df``.

    If ``other_df`` is small, Spark broadcasts it and avoids a shuffle. Otherwise the hot keys of
    ``fact_df`` are salted. If ``fact_df`` is expensive to compute, pass the ``hot`` keys of its
    materialized source table.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not is_small(fact_df) and not is_broadcastable(other_df):
        hot = HotKeys(fact_df, *join_keys) if hot is None else hot
        if hot:
            return salted_join(fact_df, other_df, join_keys, hot.pieces(), how)
    return fact_df.join(other_df, join_keys, how)


def lookup_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a ``skewed_join`` against a dimension table with at most one row per join key."""
    return skewed_join(fact_df, hint_hash_join(dimension_df), on, how, hot)
