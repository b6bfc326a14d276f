"""Exact substring deduplication of fixed-length byte strings using a sparse suffix array.

A *window* is ``length`` consecutive bytes of a document. Each window selects an anchor position
(its minimizer) based only on its content, at least ``core`` bytes before its end. Identical windows
therefore select the same anchor, and adjacent windows usually share one. Only suffixes starting at
anchors are sorted. Each is truncated at the end of its last window and carries the preceding bytes
back to the start of its first window.

Identical windows then fall in one suffix array interval with a longest common prefix (LCP) of at
least ``core``, where they are matched by comparing bytes, so hash collisions cannot affect the
result. An interval too large for one task is split by sorting it again with a longer core. Once the
core spans the whole window, sharing an interval implies a match.
"""

import math
import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.llm.corpus import (
    DOCUMENT_KEY,
    body,
    key_columns,
    releasing_shuffles,
    total_text_bytes,
)
from martloom.llm.parcels import deliver, map_to_payloads
from martloom.llm.spans import bytes_outside_spans, merge_spans, with_spans
from martloom.llm.string_sort import SortedRun, SortedRunPartitioner, common_prefix
from martloom.operators.combine import union_all
from martloom.scratch import materialize_and_measure
from martloom.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

SUFFIXES_PER_TASK = 120_000
# Intervals with more distinct passages than this are re-sorted instead of searched.
PASSAGES_PER_SEARCH = 4096

# Together these limit the size of the sample used to choose splitters.
_MAX_BUCKETS = 2**17
_SAMPLES_PER_BUCKET = 24
_SAMPLES_PER_PASSAGE = 4

_WINDOWS_PER_BATCH = 2**16
# Trailer appended after a suffix and its left context: id, tag, passage start, suffix size.
_TRAILER_FORMAT = "<qqII"
_TRAILER_SIZE = struct.calcsize(_TRAILER_FORMAT)
_END_MARKER = b"\xff"
_MATCH_SCHEMA = "id bigint, tag bigint, start bigint, stop bigint, body binary"
_MATCH_ARROW_SCHEMA = pa.schema(
    {**dict.fromkeys([*DOCUMENT_KEY, "start", "stop"], pa.int64()), "body": "binary"}
)


class _Passage(NamedTuple):
    id: int
    tag: int
    start: int
    body: bytes


def _select_anchor_positions(
    text: bytes, length: int, core: int
) -> Iterator[tuple[int, int, int]]:
    """Return ``(first window start, anchor position, last window stop)`` for each anchor."""
    ngrams = np.ndarray(len(text) - core + 1, "<u8", text + bytes(8), strides=(1,))
    ranks = (ngrams << np.uint64(8 * max(0, 8 - core))) * np.uint64(0x9E3779B97F4A7C15)
    ranks &= np.uint64(2**64 - 2**32)
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    covered, num_candidates = 1, length - core + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered = covered + step
    starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
    stops = [start + length - 1 for start in starts[1:]] + [len(text)]
    return zip(starts, ranks[starts].astype(np.uint32).tolist(), stops, strict=True)


def _generate_suffixes(
    length: int, core: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[bytes]:
    """Yield the anchored suffixes of ``(id, tag, start, body)`` rows as sortable byte strings."""
    for batch in batches:
        locations = (batch[name].to_pylist() for name in (*DOCUMENT_KEY, "start"))
        for doc_id, tag, base_offset, value in zip(
            *locations, batch["body"], strict=True
        ):
            full_text = value.as_py()
            for offset in range(0, len(full_text) - length + 1, _WINDOWS_PER_BATCH):
                text = full_text[offset : offset + _WINDOWS_PER_BATCH + length - 1]
                for start, anchor, stop in _select_anchor_positions(text, length, core):
                    trailer = struct.pack(
                        _TRAILER_FORMAT,
                        doc_id,
                        tag,
                        base_offset + offset + start,
                        stop - anchor,
                    )
                    yield b"".join(
                        (
                            text[anchor:stop],
                            _END_MARKER,
                            text[start:anchor][::-1],
                            trailer,
                        )
                    )


def _sort_suffix_chunks(
    length: int, core: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for chunk in batched(_generate_suffixes(length, core, batches), SUFFIXES_PER_TASK):
        yield zip(sorted(chunk))


def _splitters(passages: DataFrame, size: int, length: int, core: int) -> list[bytes]:
    """Choose range boundaries that partition the suffixes evenly, using a bounded sample.

    Splitters are truncated to their core so that no interval is split across buckets, unless that
    core fills an entire bucket.
    """
    estimated_suffixes = max(1.0, 2 * size / (length - core + 2))
    required_buckets = max(
        get_shuffle_partitions(passages.sparkSession),
        math.ceil(estimated_suffixes / SUFFIXES_PER_TASK),
    )
    num_buckets = min(required_buckets, _MAX_BUCKETS)
    sample_size = num_buckets * _SAMPLES_PER_BUCKET

    def generate_suffix_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            _generate_suffixes(length, core, batches), SUFFIXES_PER_TASK
        ):
            yield pa.record_batch({"suffix": pa.array(chunk, pa.binary())})

    # Longer passages are more likely to be sampled; each contributes a similar number of suffixes.
    passage_suffixes = F.octet_length("body") * (estimated_suffixes / max(size, 1))
    probability = F.greatest(passage_suffixes / _SAMPLES_PER_PASSAGE, F.lit(1.0)) * (
        sample_size / estimated_suffixes
    )
    sampled_passages = passages.filter(
        F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), F.lit(2**40)) < probability * 2**40
    )
    sample = (
        sampled_passages.mapInArrow(generate_suffix_batches, "suffix binary")
        .orderBy(F.xxhash64("suffix"))
        .limit(sample_size)
    )
    sorted_sample = sorted(sample.toArrow()["suffix"].to_pylist())
    quantiles = sorted_sample[:: max(1, math.ceil(len(sorted_sample) / num_buckets))]
    return sorted(
        splitter if splitter[:core] == previous[:core] else splitter[:core]
        for previous, splitter in pairwise(quantiles)
    )


def _iter_lcp_intervals(
    core: int, merged: SortedRun
) -> Iterator[list[tuple[bytes, int]]]:
    """Yield runs of sorted suffixes that share their first ``core`` bytes, in bounded chunks."""
    interval = []
    for entry in merged:
        if interval and (entry[1] < core or len(interval) == SUFFIXES_PER_TASK):
            yield interval
            interval = []
        interval.append(entry)
    if interval:
        yield interval


def _extract_passages(interval: list[tuple[bytes, int]], trim: bool) -> list[_Passage]:
    """Rebuild the passage around each suffix; ``trim`` keeps only the bytes shared with others."""
    locations, suffixes, left_contexts = [], [], []
    for record, _ in interval:
        *location, size = struct.unpack(_TRAILER_FORMAT, record[-_TRAILER_SIZE:])
        locations.append(location)
        suffixes.append(record[:size])
        left_contexts.append(record[size + len(_END_MARKER) : -_TRAILER_SIZE])
    left_lengths = [len(left_context) for left_context in left_contexts]
    if trim:
        lcps = pairwise([0, *(lcp for _, lcp in interval[1:]), 0])
        suffixes = [
            suffix[: max(lcp_pair)]
            for suffix, lcp_pair in zip(suffixes, lcps, strict=True)
        ]
        left_lengths = [0] * len(left_contexts)
        for i, j in pairwise(
            sorted(range(len(left_contexts)), key=left_contexts.__getitem__)
        ):
            left_lengths[j] = common_prefix(left_contexts[i], left_contexts[j])
            left_lengths[i] = max(left_lengths[i], left_lengths[j])
    return [
        _Passage(
            doc_id,
            tag,
            start + len(left_context) - left_length,
            left_context[:left_length][::-1] + suffix,
        )
        for (doc_id, tag, start), suffix, left_context, left_length in zip(
            locations, suffixes, left_contexts, left_lengths, strict=True
        )
    ]


def _find_repeated_ranges(
    passage_counts: Counter[bytes], length: int
) -> dict[bytes, tuple[int, int]]:
    """Return the range covered by repeated windows for passages that occur once in an interval."""

    def sliding_windows(text: bytes) -> list[bytes]:
        return [text[start : start + length] for start in range(len(text) - length + 1)]

    singletons = [text for text, count in passage_counts.items() if count == 1]
    window_counts, ranges = Counter(), {}
    for text in passage_counts if singletons else ():
        window_counts.update(sliding_windows(text))
    for text in singletons:
        # Every window of a passage contains its core, so repeated windows form a contiguous range.
        if starts := [
            start
            for start, window in enumerate(sliding_windows(text))
            if window_counts[window] > 1
        ]:
            ranges[text] = starts[0], starts[-1] + length
    return ranges


def _iter_matches(
    length: int, core: int, cut: Broadcast, merged: SortedRun
) -> Iterator[tuple]:
    """Yield a bucket's repeated ranges, plus the passages to re-sort, which have ``body`` set."""
    split_cores = cut.value
    for interval in _iter_lcp_intervals(core, merged):
        record, lcp = interval[0]
        is_complete = (
            lcp < core
            and len(interval) < SUFFIXES_PER_TASK
            and record[:core] not in split_cores
        )
        if is_complete and len(interval) == 1:
            continue
        passages = [
            passage
            for passage in _extract_passages(interval, is_complete)
            if len(passage.body) >= length
        ]
        passage_counts = Counter(passage.body for passage in passages)
        ranges = {
            text: (0, len(text))
            for text, n in passage_counts.items()
            if n > 1 or core == length
        }
        if core < length and is_complete and len(passage_counts) <= PASSAGES_PER_SEARCH:
            ranges |= _find_repeated_ranges(passage_counts, length)
        elif core < length:
            for doc_id, tag, start, text in {
                passage.body: passage for passage in passages
            }.values():
                yield doc_id, tag, start, None, text
        for doc_id, tag, start, text in passages:
            if span := ranges.get(text):
                yield doc_id, tag, start + span[0], start + span[1], None


def _search_bucket(
    length: int, core: int, cut: Broadcast, merged: SortedRun
) -> pa.Table:
    chunks = batched(_iter_matches(length, core, cut, merged), SUFFIXES_PER_TASK)
    batches = (
        pa.record_batch(list(zip(*rows, strict=True)), _MATCH_ARROW_SCHEMA)
        for rows in chunks
    )
    return pa.Table.from_batches(batches, _MATCH_ARROW_SCHEMA)


@releasing_shuffles
def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove all occurrences of every ``length``-byte substring that appears more than once.

    Adds ``spans``, the maximal removed byte ranges, and ``kept``, the remaining bytes. A span may
    split a multibyte character, so ``kept`` is binary. Matches may overlap or occur within one
    document, but never cross document boundaries. Every row is counted, so duplicate rows match
    each other. Null, empty and short texts have no spans. Text length is unlimited, and empty input
    produces empty output.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    sc = docs.sparkSession.sparkContext
    passages = docs.select(*key_columns(), F.lit(0).alias("start"), body())
    size, ranges = total_text_bytes(docs), []
    for core in sorted({math.ceil(length / 6), length - length // 12, length}):
        splitters = _splitters(passages, size, length, core)
        split_cores = sc.broadcast(
            {splitter[:core] for splitter in splitters if len(splitter) > core}
        )
        partitioner = SortedRunPartitioner(sc.broadcast(splitters))
        runs = map_to_payloads(
            passages, partial(_sort_suffix_chunks, length, core), partitioner
        )
        matches = deliver(
            runs,
            partitioner,
            partial(_search_bucket, length, core, split_cores),
            _MATCH_SCHEMA,
        )
        matches, metrics = materialize_and_measure(
            matches, "findings", windows=F.sum(F.octet_length("body") - length + 1)
        )
        ranges.append(matches.filter(F.col("stop").isNotNull()))
        passages = matches.filter(F.col("stop").isNull())
        size = metrics["windows"]
        if not size:
            break
    docs_with_spans = with_spans(docs, merge_spans(union_all(ranges)))
    return docs_with_spans.withColumn("kept", bytes_outside_spans())
