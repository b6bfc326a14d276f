"""Helpers for merging half-open ranges and removing them from documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.corpus import DOCUMENT_KEY, join_on_document_key, body

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(id, tag, start, stop)`` rows into ``spans``.

    Returns one row per document, with its spans sorted.
    """
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    return (
        ranges.select(*DOCUMENT_KEY, "start", "stop")
        .distinct()
        .withColumn("opens", is_span_start)
        .withColumn("span", F.count_if("opens").over(window))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(F.struct(F.min("start"), F.max("stop")).alias("extent"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("extent")).cast(SPANS_TYPE).alias("spans"))
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Join ``spans`` to ``docs``, defaulting to an empty array for unmatched documents."""
    return join_on_document_key(docs, spans).withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def uncovered_ranges(size: Column) -> Column:
    """Return the complement of ``spans`` over ``size`` items, as 1-based ``(first, length)``."""
    starts = F.array_prepend(F.col("spans.stop"), F.lit(0).cast("bigint"))
    stops = F.array_append(F.col("spans.start"), size.cast("bigint"))
    return F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(
            (start + 1).cast("int").alias("first"),
            (stop - start).cast("int").alias("length"),
        ),
    )


def bytes_outside_spans() -> Column:
    """Concatenate the bytes of ``text`` that are not covered by any span."""

    def remove_spans(text_bytes: Column) -> Column:
        segments = F.transform(
            uncovered_ranges(F.octet_length(text_bytes)),
            lambda gap: F.substring(text_bytes, gap["first"], gap["length"]).cast(
                "string"
            ),
        )
        return F.concat_ws("", segments).cast("binary")

    # Bind the bytes to a lambda variable so the text is converted once rather than once per gap.
    return F.transform(F.array(body()), remove_spans)[0]
