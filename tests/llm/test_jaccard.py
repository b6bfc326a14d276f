import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.llm import jaccard, queries
from martloom.llm.divide_skip import ShardIndex
from martloom.llm.jaccard import find_near_duplicates
from tests.building import make_df
from tests.comparing import collect_sorted
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    make_random_text,
)


def assert_matches_reference(rows, texts, shingle_size=5, threshold_pct=75):
    shingle_sets = [brute_force.shingles(text, shingle_size) for text in texts]
    assert [row["n_shingles"] for row in rows] == list(map(len, shingle_sets))
    roots = brute_force.connected_components(shingle_sets, threshold_pct)
    assert [row["component_id"] for row in rows] == [
        rows[root]["doc_id"] for root in roots
    ]
    assert len(set(roots)) < len(roots)


def collect_near_duplicates(spark, texts, *args):
    return collect_sorted_by_id(
        find_near_duplicates(make_documents(spark, texts), *args).for_each_row()
    )


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from([30, 75, 100]),
)
def test_divide_skip_components_match_brute_force(sets, threshold_pct):
    sizes = np.array(list(map(len, sets)))
    elements = np.array([e for members in sets for e in members])
    shard = ShardIndex(sizes, elements, np.arange(len(sets)), threshold_pct)
    roots = np.arange(len(sets))
    for query in range(len(sets)):
        for neighbour in shard.links(query):
            low, high = sorted(roots[[query, neighbour]])
            assert low != high
            roots[roots == high] = low
    assert roots.tolist() == brute_force.connected_components(sets, threshold_pct)


def test_edge_case_texts_match_reference(spark):
    words = make_random_text(40, 200).split()
    # Among these three texts, one pair has a Jaccard similarity of exactly 3/4 and another just below.
    borderline = [" ".join(words[:size]) for size in (44, 34, 58)]
    chain = [
        " ".join(make_random_text(41, 300).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    short = ["One", "ONE two", "one\ttwo", "É", "é", "", None]
    texts = [*corpora.make_edge_case_texts(), *borderline, *chain, *short]
    assert_matches_reference(collect_near_duplicates(spark, texts), texts)


@pytest.mark.usefixtures("as_if_large")
def test_large_groups_and_common_passages_across_shards(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SHARD_SIZES", (900, 900))
    article = make_random_text(1, 120)
    boilerplate = make_random_text(2, 40)
    texts = [
        *[make_random_text(3, 60)] * 200,
        *(replace_random_words(article, seed, 1 + seed % 5) for seed in range(150)),
        *(
            f"{boilerplate} {make_random_text(seed, 2 + seed % 20)}"
            for seed in range(100, 220)
        ),
        *(
            replace_random_words(make_random_text(seed // 3, 70), seed, 1)
            for seed in range(900, 1200)
        ),
    ]
    assert_matches_reference(collect_near_duplicates(spark, texts), texts)


def test_documents_just_below_threshold_do_not_probe_every_shard(spark, monkeypatch):
    visits, original_visits = [], jaccard._visits

    def visits_spy(*tables):
        visits.append(original_visits(*tables))
        return visits[-1]

    monkeypatch.setattr(jaccard, "_visits", visits_spy)
    variants = [
        replace_random_words(make_random_text(1, 100), seed, 2) for seed in range(400)
    ]
    unrelated_pairs = [make_random_text(seed, 3000) for seed in range(1000, 1150)] * 2
    rows = collect_near_duplicates(spark, variants + unrelated_pairs)
    assert_matches_reference(rows[: len(variants)], variants)
    assert 0 < visits[0].count() <= len(variants)


def test_among_limits_search_to_first_n_sets():
    shard = ShardIndex(np.full(4, 3), np.tile(np.arange(3), 4), np.arange(4), 75)
    assert list(shard.links(3, among=2)) == [0, 1]


def test_custom_shingle_size_and_threshold(spark):
    texts = [make_random_text(seed, 14, vocabulary=6) for seed in range(80)]
    assert_matches_reference(collect_near_duplicates(spark, texts, 2, 45), texts, 2, 45)


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = make_random_text(1, 50)
    other_text = make_random_text(2, 50)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (9, text),
        (None, other_text),
        (5, None),
        (6, None),
    ]
    docs = corpora.with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    groups = find_near_duplicates(docs)
    expected = [(None, None), (None, 4), (4, 4), (4, 4), (5, 5), (6, 6), (9, 4)]
    assert collect_sorted(groups.for_each_row(), "doc_id", "component_id") == expected
    deduplicated = collect_sorted_by_id(groups.keep_first(docs))
    assert [row["doc_id"] for row in deduplicated] == [4, 5, 6, None]
    corpora.assert_conflicting_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert (
        find_near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, []))
        .for_each_row()
        .collect()
        == []
    )


def test_sample_corpus_matches_reference(spark, sample_tables):
    texts = [
        doc["text"] for doc in corpora.read_sorted_rows(sample_tables, "documents")
    ]
    assert_matches_reference(
        collect_sorted_by_id(queries.near_duplicate_groups(spark, sample_tables)), texts
    )
