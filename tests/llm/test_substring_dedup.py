import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.llm import parcels, queries, repeats
from martloom.llm.arrays import mix64
from martloom.llm.recompression import compute_anchors, compute_signatures
from martloom.llm.substring_dedup import remove_repeated_words
from tests.building import make_df
from tests.llm import brute_force, corpora
from tests.llm.brute_force import words_of
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    make_documents,
    make_random_text,
)


def assert_matches_reference(spark, texts, width):
    rows = collect_sorted_by_id(
        remove_repeated_words(make_documents(spark, texts), width)
    )
    for row, text, mask in zip(
        rows, texts, brute_force.duplicate_word_masks(texts, width), strict=True
    ):
        assert words_of(row["kept"]) == brute_force.drop_masked(words_of(text), mask)
        assert any(mask) or row["kept"] == (text or "")


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=8, max_size=60), st.integers(1, 8))
def test_signatures_match_iff_windows_are_equal(tokens, width):
    word_hashes = mix64(np.array(tokens))
    starts = np.arange(len(tokens) - width + 1)
    windows = [tuple(tokens[start : start + width]) for start in starts]
    signatures = list(
        zip(*compute_signatures(word_hashes, starts, width).tolist(), strict=True)
    )
    anchors = compute_anchors(word_hashes, np.array(tokens) + 1, starts, width).tolist()
    distinct_triples = set(zip(windows, signatures, anchors, strict=True))
    assert len(distinct_triples) == len(set(windows)) == len(set(signatures))


@pytest.mark.parametrize("width", [20, 6, 1])
def test_edge_case_texts_match_reference(spark, width):
    assert_matches_reference(spark, corpora.make_edge_case_texts(), width)


def test_removes_only_duplicates_spanning_a_full_window(spark):
    texts = [
        make_random_text(1, 19),
        make_random_text(2, 20),
        f"a {make_random_text(1, 19)} b\n{make_random_text(2, 20)}\nc",
    ]
    rows = collect_sorted_by_id(remove_repeated_words(make_documents(spark, texts)))
    assert [row["kept"] for row in rows] == [
        *texts[:2],
        f"a {make_random_text(1, 19)} b\n\nc",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_passage_shared_by_many_documents(spark, monkeypatch):
    monkeypatch.setattr(repeats, "RECORDS_PER_TASK", 200)
    monkeypatch.setattr(parcels, "FAN_OUT", 8)
    boilerplate = make_random_text(0, 30)
    assert_matches_reference(
        spark,
        [
            f"{make_random_text(n, 9)} {boilerplate} {make_random_text(-n, 9)}"
            for n in range(300)
        ],
        20,
    )


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = make_random_text(1, 50)
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(None, text), (-7, text), (-7, text), (3, text)]
    )
    rows = collect_sorted_by_id(
        remove_repeated_words(corpora.with_conflicting_columns(docs))
    )
    assert [row["kept"] for row in rows] == [text, text, "", ""]
    corpora.assert_conflicting_columns_preserved(rows)


def test_empty_input(spark):
    assert remove_repeated_words(make_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


def test_sample_corpus_digest_matches_reference(spark, sample_tables):
    docs = corpora.read_sorted_rows(sample_tables, "documents")
    masks = brute_force.duplicate_word_masks([doc["text"] for doc in docs], 20)
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_words": len(mask),
            "n_removed": sum(mask),
            "kept_sha256": hashlib.sha256(
                " ".join(brute_force.drop_masked(words_of(doc["text"]), mask)).encode()
            ).hexdigest(),
        }
        for doc, mask in zip(docs, masks, strict=True)
    ]
    assert (
        collect_sorted_by_id(queries.repeated_word_removal(spark, sample_tables))
        == expected
    )
    assert any(row["n_removed"] for row in expected)
