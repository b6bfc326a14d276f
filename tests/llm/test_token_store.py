import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.llm import pfor, queries, recipe, token_store, tokenizing
from martloom.llm.token_store import read_documents, read_range, write_tokens
from martloom.llm.tokenizing import PieceEncoder, resolve_tokenizer_path
from tests.building import make_df
from tests.llm import corpora
from tests.llm.brute_force import serialize_token_ids, token_ids
from tests.llm.corpora import DOCUMENTS_SCHEMA, collect_sorted_by_id, make_documents

# Text fragments that exercise tokenizer split boundaries.
FRAGMENTS = [
    *"aZé1.,;:!?'\"#*)-<|ΣЖ中😀 \n\t\r\x1c\x85\u00a0\u0301\u2003\u3000",
    *["'s", "'ll", "  ", "\n\n", "the", "İ", "<|endoftext|>", "<|startoftext|>"],
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@pytest.mark.parametrize("name", [recipe.STORE_TOKENIZER, recipe.PACKING_TOKENIZER])
def test_piece_caching_and_eviction_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "PIECE_SLOTS", 128)
    encoder = PieceEncoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))
    assert encoder.cutting

    @settings(deadline=None, max_examples=600)
    @given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
    def assert_matches_reference(texts):
        offsets, ids = encoder.encode([text.encode() for text in texts])
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [token_ids(name, text)[:-1] for text in texts]

    assert_matches_reference()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1), max_size=400),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_blocks_round_trip(values, percentile):
    block_offsets, encoded = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(block_offsets, encoded)[: len(values)].tolist() == values
    assert (
        pfor.decode(block_offsets[1:], encoded).tolist()[: len(values[128:])]
        == values[128:]
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 50_000 + np.arange(128, dtype=np.uint32) % 8
    values[[5, 70]] = 60_000
    _, encoded = pfor.encode(values)
    assert encoded[:7] == (50_000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert len(encoded) == 7 + 3 * 16 + 2 * 3


def write_test_store(docs, base_dir):
    path = str(base_dir / "store")
    write_tokens(
        docs, path, resolve_tokenizer_path(recipe.STORE_TOKENIZER), recipe.EOS_TOKEN_ID
    )
    return path


def test_edge_case_texts_round_trip_by_document_and_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "IDS_PER_SEGMENT", 500)
    texts = corpora.make_edge_case_texts()
    path = write_test_store(make_documents(spark, texts), tmp_path)
    ids = [token_ids(recipe.STORE_TOKENIZER, text) for text in texts]
    starts = accumulate(map(len, ids), initial=0)
    assert collect_sorted_by_id(read_documents(spark, path)) == [
        {"doc_id": doc_id, "start": start, "ids": serialize_token_ids(doc_token_ids)}
        for doc_id, (doc_token_ids, start) in enumerate(zip(ids, starts, strict=False))
    ]
    for start, stop in [(0, 1), (130, 9000), (7, 7), (50_000, 10**9)]:
        parts = collect_sorted_by_id(read_range(spark, path, start, stop), "start")
        assert b"".join(part["ids"] for part in parts) == serialize_token_ids(
            list(chain(*ids))[start:stop]
        )


def test_duplicate_rows_null_ids_and_conflicting_columns(spark, tmp_path):
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(None, "a"), (3, "b"), (3, "b"), (-1, None)]
    )
    path = write_test_store(corpora.with_conflicting_columns(docs), tmp_path)
    rows = collect_sorted_by_id(read_documents(spark, path), "start")
    assert [(row["doc_id"], row["start"]) for row in rows] == [
        (-1, 0),
        (3, 1),
        (3, 3),
        (None, 5),
    ]


def test_empty_input(spark, tmp_path):
    assert (
        read_documents(
            spark, write_test_store(make_df(spark, DOCUMENTS_SCHEMA, []), tmp_path)
        ).collect()
        == []
    )


def test_sample_corpus_digest_matches_reference(spark, tiny_tables):
    expected, start = [], 0
    for doc in corpora.read_sorted_rows(tiny_tables, "documents"):
        ids = token_ids(recipe.STORE_TOKENIZER, doc["text"])
        expected.append(
            (doc["doc_id"], start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        )
        start += len(ids)
    actual = collect_sorted_by_id(queries.token_round_trip(spark, tiny_tables))
    assert [tuple(row.values()) for row in actual] == expected
