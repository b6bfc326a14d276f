"""Deduplication of repeated runs of lines, using a suffix array over line ids.

A repeat cannot span a unique line, so only the segments between unique lines (*stretches*) are
indexed. Their suffixes are ranked by prefix doubling (Manber and Myers, 1993): a distributed sort of
the rank pairs of two halves gives the ranks for prefixes twice as long. Suffixes that share their
first ``depth`` lines are contiguous in that order, forming one LCP interval per repeated run. All
occurrences in an interval except the earliest are removed.

A maximal repeated run is the union of its minimal sub-runs that meet the length thresholds. Only
those depths are checked, so the doubling stops there regardless of document length. A shorter run is
boilerplate if its interval spans many documents. The same then holds for its sub-runs, so checking
the minimum depth finds all such runs.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martloom.llm.corpus import (
    DOCUMENT_KEY,
    WHITESPACE,
    key_columns,
    releasing_shuffles,
    text_or_empty,
)
from martloom.llm.spans import uncovered_ranges, merge_spans, with_spans
from martloom.operators.skew import HotKeys, lookup_join
from martloom.scratch import (
    materialize_with_cleanup,
    materialize,
    materialize_and_measure,
)


def _stretch_window() -> WindowSpec:
    return Window.partitionBy(*DOCUMENT_KEY, "stretch").orderBy("position")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return non-blank lines with their ``position`` after filtering and original line ``number``."""
    trimmed_lines = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line, line_number: F.struct(
            line_number.alias("number"),
            F.btrim(line, F.lit(WHITESPACE)).alias("content"),
        ),
    )
    non_blank_lines = F.filter(trimmed_lines, lambda line: line["content"] != "")
    content = F.col("line.content")
    return (
        docs.select(*key_columns(), non_blank_lines.alias("lines"))
        .select(*DOCUMENT_KEY, F.posexplode_outer("lines").alias("position", "line"))
        .filter(F.col("position").isNotNull())
        .select(
            *DOCUMENT_KEY,
            "position",
            "line.number",
            F.length(content).alias("chars"),
            F.xxhash64(content).alias("hash"),
            F.xxhash64(F.lit(1), content).alias("check"),
        )
    )


def _minimal_run_lengths(prefix_sums: Column, min_lines: int, min_chars: int) -> Column:
    """Return the lengths at which a run meets the thresholds but needs its first or last line to.

    ``prefix_sums[n]`` is the cumulative character count after the run's first ``n`` lines.
    """

    def meets_thresholds(start: Column | int, stop: Column) -> Column:
        return (stop - start >= min_lines) & (
            prefix_sums[stop] - prefix_sums[start] >= min_chars
        )

    return F.filter(
        F.sequence(F.lit(1), F.size(prefix_sums) - 1),
        lambda depth: meets_thresholds(0, depth)
        & ~(meets_thresholds(0, depth - 1) & meets_thresholds(1, depth)),
    )


def find_repeated_lines(
    docs: DataFrame, min_lines: int, min_chars: int, min_documents: int | None = None
) -> DataFrame:
    """Return each repeated line occurrence with its ``line`` id, ``stretch`` and ``depths`` to test.

    If ``short`` is true, the first depth qualifies only when ``min_documents`` documents share it.
    """
    lines = materialize(_explode_lines(docs), "lines")
    repeat_counts = lines.groupBy("hash", "check").count().filter(F.col("count") > 1)
    is_frequent = (
        F.lit(False) if min_documents is None else F.col("count") >= min_documents
    )
    line_id = F.monotonically_increasing_id().alias("line")
    line_lookup = materialize(
        repeat_counts.select("hash", "check", line_id, is_frequent.alias("frequent"))
    )
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("position")
    end_offsets = F.collect_list("end").over(
        _stretch_window().rowsBetween(0, max(min_lines, min_chars) - 1)
    )
    below_min_chars = (F.size("totals") > min_lines) & ~F.array_contains(
        "depths", min_lines
    )
    depths = F.when(F.col("short"), F.array_prepend("depths", min_lines)).otherwise(
        F.col("depths")
    )
    return (
        lookup_join(lines, line_lookup, ["hash", "check"])
        .drop("hash", "check")
        .distinct()
        .withColumn("stretch", F.col("position") - F.row_number().over(document_window))
        .withColumn("end", F.sum("chars").over(document_window))
        .withColumn(
            "totals", F.array_prepend(end_offsets, F.col("end") - F.col("chars"))
        )
        .withColumn(
            "depths", _minimal_run_lengths(F.col("totals"), min_lines, min_chars)
        )
        .withColumn("short", F.col("frequent") & below_min_chars)
        .select(
            *DOCUMENT_KEY,
            "stretch",
            "position",
            "number",
            "line",
            "short",
            depths.alias("depths"),
        )
    )


def rank_suffixes(suffixes: DataFrame, max_depth: int) -> DataFrame:
    """Add ``ranks``, where ``ranks[k]`` orders the suffixes by their first ``2**k`` lines.

    The last rank covers ``max_depth`` lines and gives the suffix array order. Ranks are not dense.
    """
    # A rank pair can only be a hot key if its first line is one.
    hot_keys = HotKeys(suffixes, "line")
    ranked = suffixes.withColumn("ranks", F.array("line"))
    join_keys = ["line", "front", "back"]
    for level in range((max_depth - 1).bit_length()):
        front_rank = F.col("ranks")[level]
        back_rank = F.coalesce(
            F.lead(front_rank, 2**level).over(_stretch_window()), F.lit(-1)
        )
        pairs = materialize(
            ranked.withColumns({"front": front_rank, "back": back_rank}), "rank_pairs"
        )
        sorted_pairs = pairs.select(*join_keys).distinct().orderBy("front", "back")
        rank_lookup = materialize(
            sorted_pairs.withColumn("rank", F.monotonically_increasing_id()), "ranks"
        )
        ranked = lookup_join(pairs, rank_lookup, join_keys, hot=hot_keys).select(
            *suffixes.columns, F.array_append("ranks", F.col("rank")).alias("ranks")
        )
    return ranked


def _explode_prefixes(ranked: DataFrame, max_depth: int) -> DataFrame:
    """Return one prefix per suffix and depth, keyed by the ranks of its two overlapping halves."""
    lookahead = F.collect_list(F.struct("ranks", "number")).over(
        _stretch_window().rowsBetween(0, max_depth - 1)
    )
    length = F.col("depth")
    level = F.length(F.bin(length)) - 1
    second_half = F.col("ahead")[length - F.pow(F.lit(2), level).cast("int")]
    return (
        ranked.withColumn("ahead", lookahead)
        .withColumn("depth", F.explode("depths"))
        .select(
            "depth",
            (F.col("short") & (length == F.col("depths")[0])).alias("short"),
            F.col("ranks")[level].alias("front"),
            second_half["ranks"][level].alias("back"),
            F.element_at("ranks", -1).alias("rank"),
            *DOCUMENT_KEY,
            F.col("number").alias("start"),
            (F.col("ahead")[length - 1]["number"] + 1).alias("stop"),
        )
    )


def _find_lcp_intervals(prefixes: DataFrame) -> DataFrame:
    """Return the suffix array ranges that share ``depth`` lines, with their earliest occurrence."""
    return prefixes.groupBy("depth", "front", "back").agg(
        F.min("rank").alias("first_rank"),
        F.max("rank").alias("last_rank"),
        F.min(F.struct(*DOCUMENT_KEY, "start")).alias("earliest"),
    )


def _filter_qualifying_prefixes(prefixes: DataFrame, min_documents: int) -> DataFrame:
    """Keep prefixes that are long enough or occur in at least ``min_documents`` documents."""
    short_prefixes = prefixes.filter("short")
    interval_keys = ["front", "back"]
    doc_counts = short_prefixes.groupBy(*interval_keys).agg(
        F.count_distinct(*DOCUMENT_KEY).alias("documents")
    )
    frequent_intervals = materialize(
        doc_counts.filter(F.col("documents") >= min_documents).select(*interval_keys)
    )
    return prefixes.filter(~F.col("short")).unionByName(
        lookup_join(short_prefixes, frequent_intervals, interval_keys)
    )


def _find_duplicate_spans(
    docs: DataFrame, min_lines: int, min_chars: int, min_documents: int | None
) -> DataFrame:
    """Return each document's duplicate line ``spans``, excluding the earliest in each LCP interval."""
    repeated_lines = find_repeated_lines(docs, min_lines, min_chars, min_documents)
    suffixes, metrics = materialize_and_measure(
        repeated_lines, "suffixes", depth=F.max(F.array_max("depths"))
    )
    max_depth = metrics["depth"] or 1
    prefixes = materialize(
        _explode_prefixes(rank_suffixes(suffixes, max_depth), max_depth), "prefixes"
    )
    first_occurrences = _find_lcp_intervals(prefixes).select("depth", "earliest.*")
    if min_documents is not None:
        prefixes = _filter_qualifying_prefixes(prefixes, min_documents)
    return merge_spans(
        prefixes.join(first_occurrences, first_occurrences.columns, "left_anti")
    )


@releasing_shuffles
def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 50,
    min_documents: int | None = None,
) -> DataFrame:
    """Deduplicate sufficiently long or frequent runs of lines, keeping the first occurrence.

    A run needs at least ``min_lines`` lines and ``min_chars`` characters, so a short line such as
    ``}`` is removed only as part of a longer repeat. Occurrences are ordered by document key, then
    line number, and are all evaluated against the original input. Lines are trimmed and compared by
    128-bit hash. Blank lines neither count towards a run nor interrupt it.

    If ``min_documents`` is set, a run shared by that many documents is treated as boilerplate and
    exempt from ``min_chars``. This suits prose, but would strip lines such as ``}`` from source code.

    Adds ``spans`` (the removed 0-based line ranges) and ``kept`` (the remaining text). Duplicate rows
    count as one document and are not deduplicated against each other. Null or empty text yields an
    empty string. Texts may be of any length, and empty input produces an empty result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    find_spans = partial(
        _find_duplicate_spans, docs, min_lines, min_chars, min_documents
    )
    spans = materialize_with_cleanup(docs.sparkSession, find_spans, "spans")

    def rebuild_text(lines: Column) -> Column:
        segments = F.transform(
            uncovered_ranges(F.size(lines)),
            lambda gap: F.slice(lines, gap["first"], gap["length"]),
        )
        return F.concat_ws("\n", F.flatten(segments))

    deduplicated_text = F.transform(
        F.array(F.split(text_or_empty(), "\n")), rebuild_text
    )[0]
    return with_spans(docs, spans).withColumn("kept", deduplicated_text)
