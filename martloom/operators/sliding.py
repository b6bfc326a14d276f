"""Count events in many fixed-width time windows without a range join.

A range join of windows to events grows quadratically with the traffic of a hot ``place``. This
module instead buckets time into blocks of one window width and runs a sweep line over each block.
As the window start advances, the current block's events leave the window and the next block's
events enter it, so running sums over two blocks cover every window that starts in the first.
Duplicate events are pre-aggregated and windows are deduplicated, so each sort covers only the
distinct timestamps of one place across two blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EVENT_COLUMNS = ("place", "label", "time")


def _build_sweep_events(events: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """Build sweep rows by ``block`` and ``offset``. ``change`` is a count delta, 0 for a window."""
    offset = F.pmod("time", F.lit(width))
    block = F.col("time") - offset
    event_count = F.col("copies")

    def build_entry(block_start: Column, block_offset: Column, delta: Column) -> Column:
        return F.struct(
            block_start.alias("block"),
            block_offset.alias("offset"),
            delta.alias("change"),
        )

    # An event is added in the previous block, seeds its own block's count, and is then removed.
    event_deltas = F.array(
        build_entry(block - width, offset, event_count),
        build_entry(block, F.lit(-1), event_count),
        build_entry(block, offset, -event_count),
    )
    grouped_events = events.groupBy(*_EVENT_COLUMNS).agg(
        F.count("*").alias("copies"), F.min("id").alias("id")
    )
    queries = windows.distinct().select(
        "*", F.inline(F.array(build_entry(block, offset, F.lit(0))))
    )
    return grouped_events.select(
        *_EVENT_COLUMNS, "id", F.inline(event_deltas)
    ).unionByName(queries, allowMissingColumns=True)


def aggregate_window_events(
    events: DataFrame, windows: DataFrame, width: int
) -> DataFrame:
    """For each window, aggregate the events with the same place and a different label.

    ``events`` has columns ``(place, label, time, id)`` and ``windows`` has ``(place, label, time)``,
    with integer times. A window covers ``[time, time + width)``. Returns one row per distinct
    window with the event count (``events``), the distinct label count (``labels``), and the id of
    the first event ordered by time and then id (``first_id``).
    """
    if width <= 0:
        raise ValueError(f"A window must have a positive width, not {width}")
    sweep_events = _build_sweep_events(
        events.toDF(*_EVENT_COLUMNS, "id"), windows.toDF(*_EVENT_COLUMNS), width
    )
    delta = F.col("change")
    same_label_count = F.col("own_label")
    is_event = delta != 0

    def running_sum(value: Column, *keys: str) -> Column:
        sweep_window = Window.partitionBy("place", "block", *keys).orderBy(
            "offset", is_event, -delta
        )
        return F.sum(value).over(sweep_window.rowsBetween(Window.unboundedPreceding, 0))

    # The distinct label count rises when a label's count turns positive and falls when it hits 0.
    distinct_label_delta = (same_label_count > 0).cast("int") - (
        same_label_count > delta
    ).cast("int")
    running_counts = (
        sweep_events.repartition("place", "block")
        .withColumn("own_label", running_sum(delta, "label"))
        .withColumns(
            {
                "events": running_sum(delta) - same_label_count,
                "labels": running_sum(distinct_label_delta)
                - (same_label_count > 0).cast("int"),
            }
        )
    )

    # Look ahead with a running last() in descending time order. The first event with a different
    # label is the next event or, if that has the same label, the next event's own result.
    descending_window = Window.partitionBy("place", "block").orderBy(
        F.desc("time"), is_event.desc(), F.desc("id")
    )
    next_event = F.last(F.when(is_event, F.struct("label", "id")), ignorenulls=True)
    other_label_id = F.when(F.col("next.label") != F.col("label"), F.col("next.id"))
    backfilled_id = F.last(F.when(is_event, other_label_id), ignorenulls=True)
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    first_id = F.coalesce(other_label_id, backfilled_id.over(lookahead_window))
    return (
        running_counts.filter(F.col("offset") >= 0)
        .withColumn("next", next_event.over(lookahead_window))
        .withColumn("first_id", F.when(F.col("events") > 0, first_id))
        .filter(~is_event)
        .select(*_EVENT_COLUMNS, "events", "labels", "first_id")
    )
