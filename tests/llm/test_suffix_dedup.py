import hashlib
import os.path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.llm import parcels, queries, string_sort, suffix_dedup
from martloom.llm.string_sort import encode_run, merge_runs, decode_run
from martloom.llm.suffix_dedup import remove_repeated_bytes
from tests.building import make_df
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    make_documents,
    make_random_text,
)

BYTES_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"ab" * 20]), max_size=6
).map(b"".join)


def assert_matches_reference(spark, texts, min_length):
    rows = collect_sorted_by_id(
        remove_repeated_bytes(make_documents(spark, texts), min_length)
    )
    for row, text, mask in zip(
        rows, texts, brute_force.duplicate_byte_masks(texts, min_length), strict=True
    ):
        assert [
            tuple(span.values()) for span in row["spans"]
        ] == brute_force.mask_to_spans(mask)
        assert row["kept"] == bytes(
            brute_force.drop_masked((text or "").encode(), mask)
        )


@settings(deadline=None)
@given(st.lists(st.lists(BYTES_STRATEGY, max_size=8), max_size=7))
def test_merging_front_coded_runs_yields_sorted_strings_and_lcp_lengths(runs):
    merged = list(merge_runs([decode_run(encode_run(sorted(run))) for run in runs]))
    sorted_strings = sorted(string for run in runs for string in run)
    assert merged == [
        (string, len(os.path.commonprefix([previous, string])))
        for previous, string in zip(
            [b"", *sorted_strings], sorted_strings, strict=False
        )
    ]


def test_merging_does_not_rescan_known_prefixes(monkeypatch):
    prefix, scanned_lengths = b"p" * 1000, []
    runs = [
        encode_run([prefix + b"%03d" % n for n in range(run, 400, 4)])
        for run in range(4)
    ]
    original_common_prefix = string_sort.common_prefix

    def common_prefix_spy(first, second, known=0):
        scanned_lengths.append(original_common_prefix(first, second, known) - known)
        return known + scanned_lengths[-1]

    monkeypatch.setattr(string_sort, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs([decode_run(run) for run in runs]))) == 400
    assert sum(scanned_lengths) <= 3 * len(prefix) + 3 * 400


@pytest.mark.parametrize("length", [200, 23, 1])
def test_edge_case_texts_match_reference(spark, length):
    assert_matches_reference(
        spark, corpora.make_edge_case_texts(long_words=15_000), length
    )


def test_removes_only_duplicates_meeting_min_length(spark):
    shared = make_random_text(1, 100)
    texts = [
        f"<{shared[:199]}>",
        f"[{shared[:199]}]",
        f"({shared[300:500]})",
        shared[300:500],
    ]
    rows = collect_sorted_by_id(remove_repeated_bytes(make_documents(spark, texts)))
    assert [row["kept"] for row in rows] == [
        texts[0].encode(),
        texts[1].encode(),
        b"()",
        b"",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_common_passage_exceeding_task_suffix_limit(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_TASK", 60)
    monkeypatch.setattr(suffix_dedup, "PASSAGES_PER_SEARCH", 5)
    monkeypatch.setattr(parcels, "FAN_OUT", 8)
    short_passage = make_random_text(1, 9)
    long_passage = make_random_text(2, 14)
    texts = [
        f"{make_random_text(n, 4, 3)} {short_passage} {make_random_text(-n, 4, 3)}"
        for n in range(300)
    ]
    assert_matches_reference(
        spark, [*texts, *(f"{n} {long_passage} {n}" for n in range(300))], 60
    )


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    duplicate_text = make_random_text(1, 50)
    unique_text = make_random_text(2, 50)
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, duplicate_text), (1, duplicate_text), (1, unique_text), (None, "short")],
    )
    rows = collect_sorted_by_id(
        remove_repeated_bytes(corpora.with_conflicting_columns(docs))
    )
    assert sorted(row["kept"] for row in rows) == [
        b"",
        b"",
        b"short",
        unique_text.encode(),
    ]
    corpora.assert_conflicting_columns_preserved(rows)


def test_empty_input(spark):
    assert remove_repeated_bytes(make_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


def test_sample_corpus_digest_matches_reference(spark, tiny_tables):
    docs = corpora.read_sorted_rows(tiny_tables, "documents")
    masks = brute_force.duplicate_byte_masks([doc["text"] for doc in docs], 200)
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(mask),
            "n_removed": sum(mask),
            "n_spans": len(brute_force.mask_to_spans(mask)),
            "kept_sha256": hashlib.sha256(
                bytes(brute_force.drop_masked((doc["text"] or "").encode(), mask))
            ).hexdigest(),
        }
        for doc, mask in zip(docs, masks, strict=True)
    ]
    assert (
        collect_sorted_by_id(queries.repeated_byte_removal(spark, tiny_tables))
        == expected
    )
    assert any(row["n_removed"] for row in expected)
