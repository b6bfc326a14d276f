import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.llm import queries, recipe
from martloom.llm.cutting_stock import solve_cutting_stock
from martloom.llm.packing import pack_documents
from martloom.llm.tokenizing import resolve_tokenizer_path
from tests.building import make_df
from tests.llm import corpora
from tests.llm.brute_force import serialize_token_ids, token_ids
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_documents, make_random_text


def assert_valid_packing(pieces, docs):
    """Assert that the pieces cover every token of each ``(doc_id, text)`` exactly once, without gaps."""
    sequence_lengths = Counter()
    pieces_by_doc = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
        fields = (
            piece[name] for name in ("start", "length", "ids_crc32", "doc_tokens")
        )
        pieces_by_doc[piece["doc_id"]][tuple(fields)] += 1
    for (doc_id, text), copies in Counter(docs).items():
        ids = token_ids(recipe.PACKING_TOKENIZER, text)
        next_start = 0
        for (start, length, checksum, doc_tokens), count in sorted(
            pieces_by_doc.pop(doc_id).items()
        ):
            assert (start, doc_tokens, count) == (next_start, len(ids), copies)
            assert checksum == zlib.crc32(
                serialize_token_ids(ids[start : start + length])
            )
            next_start += length
        assert next_start == len(ids)
    assert (
        not pieces_by_doc and max(sequence_lengths.values()) <= recipe.SEQUENCE_LENGTH
    )
    return list(sequence_lengths.values())


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12) | st.integers(1, 5)))
def test_cutting_stock_meets_demand_exactly(histogram):
    packed_counts = Counter()
    for pattern, num_bins in solve_cutting_stock(histogram, 40):
        assert sum(size * count for size, count in pattern.items()) <= 40
        packed_counts.update(
            {size: count * num_bins for size, count in pattern.items()}
        )
    assert packed_counts == histogram


def test_cutting_stock_beats_first_fit_decreasing():
    # On this input, first-fit decreasing needs 11/9 of the optimal number of bins.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(num_bins for _, num_bins in solve_cutting_stock(histogram, 100)) == 9000


def test_cutting_stock_is_near_lower_bound_for_large_corpus():
    lengths = np.random.default_rng(1).lognormal(3.5, 1, 10**6).astype(int) % 256 + 1
    total_bins = sum(
        num_bins for _, num_bins in solve_cutting_stock(Counter(lengths.tolist()), 256)
    )
    assert total_bins <= 1.003 * lengths.sum() / 256


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_and_skewed_lengths(spark):
    rows = [
        *enumerate([*corpora.make_edge_case_texts(), *["same"] * 3000]),
        (None, "no id"),
        (3, "one"),
    ]
    docs = corpora.with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert_valid_packing(recipe.build_packed_pieces(docs).toArrow().to_pylist(), rows)


def test_assembled_sequences_contain_pieces_and_padding(spark):
    texts = [make_random_text(seed, seed) for seed in range(14)]
    tokenizer_path = resolve_tokenizer_path(recipe.PACKING_TOKENIZER)
    packing = pack_documents(
        make_documents(spark, texts), tokenizer_path, recipe.EOS_TOKEN_ID, 100, unit=1
    )
    sequences = packing.sequences(pad_id=7).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(14)
    )
    for row in sequences:
        ids = [
            i
            for doc_id in row.doc_ids
            for i in token_ids(recipe.PACKING_TOKENIZER, texts[doc_id])
        ]
        padding = [] if len(ids).bit_count() == 1 else [7] * (100 - len(ids))
        assert (row.length, row.ids) == (len(ids), serialize_token_ids(ids + padding))


def test_empty_input(spark):
    assert (
        recipe.build_packed_pieces(make_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []
    )


def test_sample_corpus_has_low_padding_overhead(spark, sample_tables):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in corpora.read_sorted_rows(sample_tables, "documents")
    ]
    pieces = queries.packed_pieces(spark, sample_tables).toArrow().to_pylist()
    lengths = assert_valid_packing(pieces, docs)
    assert len(lengths) <= 1.02 * math.ceil(sum(lengths) / recipe.SEQUENCE_LENGTH)
