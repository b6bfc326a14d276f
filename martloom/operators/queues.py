"""Allocate numbered items to ordered requests without processing a whole group in one task.

Each request takes the next available items in its range. Its effect on the next available item
number is a *transition*: add an offset, then clamp. Transitions compose into another transition, so
a parallel prefix scan can reduce each block of requests to one, recursing until one block remains.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.numbers import divide_truncating
from martloom.operators.ordered import OrderedGroups, sum_before
from martloom.scratch import materialize_and_measure

MOVES_PER_BLOCK = 256


def _apply_transition(transition: Column, level: Column) -> Column:
    return F.least(
        F.greatest(level + transition["add"], transition["low"]), transition["high"]
    )


def _compose_transitions(first: Column, second: Column) -> Column:
    bounds = (
        _apply_transition(second, first[name]).alias(name) for name in ("low", "high")
    )
    return F.struct((first["add"] + second["add"]).alias("add"), *bounds)


def _compute_prefix_levels(
    transitions_df: DataFrame, keys: Sequence[str], max_index: int
) -> DataFrame:
    """Compute the ``level`` at each ``turn`` from the group's preceding transitions (``move``)."""
    block_id = divide_truncating(F.col("turn"), MOVES_PER_BLOCK).alias("turn")
    sorted_transitions = F.sort_array(F.collect_list(F.struct("turn", "move")))["move"]
    blocks_df = transitions_df.groupBy(*keys, block_id).agg(
        sorted_transitions.alias("moves")
    )
    if max_index < MOVES_PER_BLOCK:
        blocks_df = blocks_df.withColumn("level", F.lit(0).cast("bigint"))
    else:
        composed = F.aggregate(
            F.slice("moves", 2, MOVES_PER_BLOCK),
            F.col("moves")[0],
            _compose_transitions,
        )
        block_levels_df = _compute_prefix_levels(
            blocks_df.withColumn("move", composed), keys, max_index // MOVES_PER_BLOCK
        )
        blocks_df = blocks_df.join(block_levels_df, [*keys, "turn"])
    levels = F.aggregate(
        F.slice("moves", 1, F.size("moves") - 1),
        F.array("level").cast("array<bigint>"),
        lambda acc, transition: F.array_append(
            acc, _apply_transition(transition, F.element_at(acc, -1))
        ),
    )
    exploded_df = blocks_df.select(
        *keys, "turn", F.posexplode(levels).alias("place", "level")
    )
    return exploded_df.select(
        *keys, (F.col("turn") * MOVES_PER_BLOCK + F.col("place")).alias("turn"), "level"
    )


def allocate_items(
    requests_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Allocate an item range ``[first, stop)`` to each request, in order within each group.

    A request asks for ``wanted`` items from ``[low, high)`` and receives the lowest-numbered ones
    still available. Both bounds must be non-decreasing across a group's requests.
    """
    quantity, low, high = (
        F.col(name).cast("bigint") for name in ("wanted", "low", "high")
    )
    transition = F.struct(
        quantity.alias("add"),
        F.least(low + quantity, high).alias("low"),
        high.alias("high"),
    )
    queue_df = (
        OrderedGroups.of(requests_df, keys, order_by)
        .scan(turn=sum_before(F.lit(1)))
        .rows()
    )
    queue_df, metrics = materialize_and_measure(
        queue_df.withColumn("move", transition), "queue", last=F.max("turn")
    )
    allocated_df = queue_df.join(
        _compute_prefix_levels(queue_df, keys, metrics["last"] or 0), [*keys, "turn"]
    )
    stop = _apply_transition(F.col("move"), F.col("level")).alias("stop")
    return allocated_df.select(
        *requests_df.columns, F.greatest("level", low).alias("first"), stop
    )
