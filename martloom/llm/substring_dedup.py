"""Deduplicate long word sequences using recompression, keeping the first occurrence of each.

The first Spark pass finds *candidates*. Each window has an anchor, its largest symbol, shared by
about eight adjacent windows; a window whose anchor occurs nowhere else is unique. The second pass
*verifies* the remaining windows using all their symbols and finds each one's earliest occurrence.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.llm.arrays import (
    rebatch_by_text_size,
    combine_hashes,
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
    run_start_mask,
    split_words,
    to_list_array,
)
from martloom.llm.corpus import (
    DOCUMENT_KEY,
    body,
    key_columns,
    releasing_shuffles,
    total_text_bytes,
)
from martloom.llm.recompression import compute_anchors, compute_signatures
from martloom.llm.repeats import find_repeats
from martloom.llm.spans import SPANS_TYPE, bytes_outside_spans, with_spans
from martloom.scratch import materialize, materialize_and_measure
from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_TEXT_BYTES_PER_BATCH = 2**18
_RANGE_SCHEMA = (
    "id bigint, tag bigint, starts array<bigint>, stops array<bigint>, covered bigint"
)
# This estimate only affects the number of tasks.
_BYTES_PER_WORD = 5


def _find_anchor_runs(
    anchors: np.ndarray, doc_indices: np.ndarray, hash_sums: np.ndarray
) -> np.ndarray:
    """Return the bounds of each run of consecutive windows that share an anchor.

    Periodic text can repeat a window within a run, which is detected by equal ``hash_sums`` of the
    windows' words. Such a run is split in two so that its anchor occurs twice.
    """
    bounds = find_run_bounds(anchors, doc_indices)
    run_starts = np.repeat(bounds[:-1], np.diff(bounds))
    window_hashes = combine_hashes(hash_sums, run_starts)
    order = np.argsort(window_hashes)
    periodic_windows = order[~run_start_mask(window_hashes[order])]
    return np.sort(
        np.concatenate([bounds, np.unique(run_starts[periodic_windows]) + 1])
    )


def _generate_anchor_records(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield the anchor, document key, first window index and window count of each anchor run."""
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        words = split_words(batch["body"].to_pylist())
        window_counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
        doc_indices = np.repeat(np.arange(len(batch)), window_counts)
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        anchors = compute_anchors(words.hashes, words.sizes, window_starts, width)
        prefix_sums = lengths_to_offsets(words.hashes.view(np.int64))
        bounds = _find_anchor_runs(
            anchors,
            doc_indices,
            prefix_sums[window_starts + width] - prefix_sums[window_starts],
        )
        run_starts, doc_indices = bounds[:-1], doc_indices[bounds[:-1]]
        keys = (batch[name].to_numpy()[doc_indices] for name in DOCUMENT_KEY)
        word_positions = window_starts[run_starts] - words.offsets[doc_indices]
        yield np.stack(
            [anchors[run_starts].view(np.int64), *keys, word_positions, np.diff(bounds)]
        )


def _generate_window_records(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield the signature, document key, byte offset and byte length of each candidate window."""
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        words = split_words(batch["body"].to_pylist())
        (range_counts, starts), (_, stops) = flatten_list_array(
            batch["starts"]
        ), flatten_list_array(batch["stops"])
        doc_indices, window_counts = (
            np.repeat(np.arange(len(batch)), range_counts),
            stops - starts,
        )
        # Reparse only the candidate passages.
        word_counts = window_counts + width - 1
        word_indices = concat_ranges(words.offsets[doc_indices] + starts, word_counts)
        window_starts = concat_ranges(
            np.cumsum(word_counts) - word_counts, window_counts
        )
        front, back = compute_signatures(
            words.hashes[word_indices], window_starts, width
        )
        first_word = word_indices[window_starts]
        last_word = word_indices[window_starts] + width - 1
        byte_lengths = (
            words.starts[last_word] + words.sizes[last_word] - words.starts[first_word]
        )
        keys = (
            np.repeat(batch[name].to_numpy()[doc_indices], window_counts)
            for name in DOCUMENT_KEY
        )
        signature = combine_hashes(front, back).view(np.int64), back.view(np.int64)
        yield np.stack([*signature, *keys, words.starts[first_word], byte_lengths])


def _merge_ranges(records: np.ndarray) -> pa.Table:
    """Merge overlapping or adjacent ``(id, tag, start, size)`` ranges within each document."""
    ids, tags, starts, sizes = records[:, np.lexsort(records[2::-1])]
    is_doc_start = run_start_mask(ids, tags)
    # Offset each document past the previous ones so a single running maximum works for all.
    doc_offsets = np.cumsum(is_doc_start) << 32
    max_stops = np.maximum.accumulate(doc_offsets + starts + sizes) - doc_offsets
    is_range_start = is_doc_start | (starts > np.roll(max_stops, 1))
    starts = starts[is_range_start]
    stops = max_stops[np.roll(is_range_start, -1)]
    bounds = find_run_bounds(doc_offsets[is_range_start])
    return pa.table(
        {
            "id": ids[is_doc_start],
            "tag": tags[is_doc_start],
            "starts": to_list_array(bounds, starts),
            "stops": to_list_array(bounds, stops),
            "covered": np.add.reduceat(stops - starts, bounds[:-1]),
        }
    )


@releasing_shuffles
def remove_repeated_words(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove every sequence of ``width`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller key, or starts earlier in the
    same document. Matching uses the original input, compares words exactly and ignores whitespace
    between them. Adds ``spans``, the removed byte ranges (each from the start of its first word to
    the end of its last), and ``kept``, the remaining text.

    Duplicate rows count as one document and are not deduplicated against each other. Null, empty
    and short texts have no spans. Text length is unlimited, and empty input produces empty output.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    texts = docs.select(*key_columns(), body())
    find_repeated_ranges = partial(
        find_repeats, report=_merge_ranges, schema=_RANGE_SCHEMA, detail_rows=2
    )
    estimated_runs = total_text_bytes(docs) / _BYTES_PER_WORD * 3 / (width + 2)
    anchor_matches = find_repeated_ranges(
        texts, partial(_generate_anchor_records, width), expected=estimated_runs
    )
    candidates, totals = materialize_and_measure(
        anchor_matches, "suspects", windows=F.sum("covered")
    )
    verified = find_repeated_ranges(
        texts.join(candidates, list(DOCUMENT_KEY)).sortWithinPartitions(*DOCUMENT_KEY),
        partial(_generate_window_records, width),
        expected=totals["windows"] or 0,
        feature_rows=2,
        spare_first=True,
    )
    spans = verified.select(
        *DOCUMENT_KEY, F.arrays_zip("starts", "stops").cast(SPANS_TYPE).alias("spans")
    )
    docs_with_spans = with_spans(docs, materialize(spans, "spans"))
    return docs_with_spans.withColumn("kept", bytes_outside_spans().cast("string"))
