"""Compute order-dependent columns without sending a whole table or hot key to a single task.

Rows are range-partitioned into slices of roughly equal size. Each slice is processed independently
and then adjusted using a one-row summary of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martloom.operators.sizes import is_small
from martloom.operators.skew import HotKeys
from martloom.scratch import materialize

_SLICE = "__slice"
_ROW_ID = "__serial"
_PIECE = "__piece"
_CARRY = "__carried"
_SORT_PREFIX = "__lead"


def sort_prefix(*keys: str) -> Column:
    """Return a hash column to place before ``keys`` in sort-based grouping.

    Spark's sort is fast only when the first eight bytes differ, and sequential IDs share those.
    """
    return F.xxhash64(*keys)


def _assign_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows, adding a slice ID and a row ID that increments within each slice.

    Spark resamples the range boundaries on every evaluation, so the result is materialized.
    """
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {_SLICE: F.spark_partition_id(), _ROW_ID: F.monotonically_increasing_id()}
    return materialize(partitioned_df.withColumns(id_cols), "slices")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in the given order. Collects one summary row per slice."""
    sliced_df = _assign_slices(df, order_by)
    slice_stats = sliced_df.groupBy(_SLICE).agg(F.min(_ROW_ID), F.count("*")).collect()
    offsets = [0] * (max((row[_SLICE] for row in slice_stats), default=0) + 1)
    position = 1
    for slice_id, first_row_id, row_count in sorted(slice_stats):
        offsets[slice_id] = position - first_row_id
        position += row_count
    offset = F.expr(f"array({', '.join(map(str, offsets))})")[F.col(_SLICE)]
    return sliced_df.withColumn(output_col, F.col(_ROW_ID) + offset).drop(
        _SLICE, _ROW_ID
    )


@dataclass(frozen=True)
class Scan:
    """A window calculation over a group that can be split across slices.

    ``over`` evaluates ``value`` over a window, excluding the current row. ``summary`` aggregates a
    slice, given the sort key. ``merge`` combines the slice-local result with that of other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_row(*columns: str) -> Scan:
    """Build a scan for the previous row's ``columns`` as a struct; null for a group's first row."""
    return Scan(F.struct(*columns), lambda v, w: F.lag(v).over(w), F.max_by, F.coalesce)


def next_row(*columns: str) -> Scan:
    """Build a scan for the next row's ``columns`` as a struct; null for a group's last row."""
    return Scan(
        F.struct(*columns), lambda v, w: F.lead(v).over(w), F.min_by, F.coalesce
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the running maximum of preceding rows; null if there are none."""
    return Scan(
        value,
        lambda v, w: F.max(v).over(_preceding_frame(w)),
        lambda v, _: F.max(v),
        F.greatest,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan for the running sum of preceding rows; 0 if there are none."""
    return Scan(
        value,
        lambda v, w: F.coalesce(F.sum(v).over(_preceding_frame(w)), F.lit(0)),
        lambda v, _: F.sum(v),
        lambda local_sum, carry: local_sum + carry,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware window functions over groups of any size.

    Only rows with hot keys are split into slices; all other rows use a standard window.
    The ``order`` columns sort ascending and must uniquely identify each row within its group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        skewed: bool = True,
    ) -> Self:
        """Group ``df`` by ``keys``. Pass ``skewed=False`` to skip hot key detection."""
        ordinary_df, sliced_df = df, None
        if skewed and not is_small(df):
            ordinary_df = materialized_df = materialize(df, "groups")
            if hot_keys := HotKeys(materialized_df, *keys):
                ordinary_df = materialized_df.filter(~hot_keys.contains())
                sliced_df = _assign_slices(
                    materialized_df.filter(hot_keys.contains()), [*keys, *order_by]
                ).drop(_ROW_ID)
        partitioned_df = ordinary_df.repartition(*keys).withColumn(
            _SORT_PREFIX, sort_prefix(*keys)
        )
        return cls(keys, order_by, partitioned_df, sliced_df)

    def scan(self, **scans: Scan) -> Self:
        """Add one column per scan. Chained calls can reference columns added by earlier calls."""
        window = Window.partitionBy(_SORT_PREFIX, *self.keys).orderBy(*self.order)
        columns = {name: scan.over(scan.value, window) for name, scan in scans.items()}
        hot_df = None if self.hot is None else self._scan_slices(scans)
        return replace(self, ordinary=self.ordinary.withColumns(columns), hot=hot_df)

    def rows(self) -> DataFrame:
        """Return all rows with the scan columns added so far."""
        ordinary_df = self.ordinary.drop(_SORT_PREFIX)
        return (
            ordinary_df
            if self.hot is None
            else ordinary_df.unionByName(self.hot.drop(_SLICE))
        )

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_key = F.struct(*self.keys, _SLICE).alias(_PIECE)
        sort_key = F.struct(*self.order)
        summaries_df = self.hot.groupBy(*self.keys, _SLICE).agg(
            *(
                scan.summary(scan.value, sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry = F.struct(
            *(scan.over(F.col(n), group_window).alias(n) for n, scan in scans.items())
        )
        slice_window = Window.partitionBy(_PIECE).orderBy(*self.order)
        merged_cols = {
            name: scan.merge(scan.over(scan.value, slice_window), F.col(_CARRY)[name])
            for name, scan in scans.items()
        }
        return (
            self.hot.select("*", slice_key)
            .join(summaries_df.select(slice_key, carry.alias(_CARRY)), _PIECE)
            .withColumns(merged_cols)
            .drop(_PIECE, _CARRY)
        )
