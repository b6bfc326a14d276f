import random

import pytest

from martloom.llm import queries, stages
from martloom.llm.line_dedup import rank_suffixes, remove_repeated_lines
from tests.building import make_df
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    make_documents,
    make_random_text,
)


def non_blank_lines(text):
    return [line for line in text.split("\n") if brute_force.words_of(line)]


def make_repeated_line_texts(num_texts):
    """Generate texts from a small set of lines so that runs of every length repeat."""
    rng = random.Random(1)
    lines = [
        "}",
        "{",
        " } ",
        "",
        "end if",
        "menu",
        make_random_text(1, 5),
        make_random_text(2, 12),
    ]
    return [
        "\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(num_texts)
    ]


def assert_matches_reference(spark, texts, *thresholds):
    rows = collect_sorted_by_id(
        remove_repeated_lines(make_documents(spark, texts), *thresholds)
    )
    expected = brute_force.deduplicate_lines(texts, *thresholds)
    assert [non_blank_lines(row["kept"]) for row in rows] == expected
    assert all(row["spans"] or row["kept"] == (row["text"] or "") for row in rows)


def test_prefix_doubling_matches_suffix_array_order(spark):
    lines = random.Random(2).choices(range(2), k=40)
    rows = [(1, 1, 0, position, line) for position, line in enumerate(lines)]
    suffixes = make_df(
        spark, "id bigint, tag bigint, stretch int, position int, line bigint", rows
    )
    ranks = [
        row["ranks"][-1]
        for row in collect_sorted_by_id(rank_suffixes(suffixes, 8), "position")
    ]
    prefixes = [tuple(lines[position : position + 8]) for position in range(len(lines))]
    assert [sorted(ranks).index(rank) for rank in ranks] == list(
        map(sorted(prefixes).index, prefixes)
    )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 50), (3, 0), (1, 1)])
def test_edge_case_texts_match_reference(spark, min_lines, min_chars):
    assert_matches_reference(
        spark,
        [*corpora.make_edge_case_texts(), *make_repeated_line_texts(40)],
        min_lines,
        min_chars,
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_lines_shared_by_most_documents(spark):
    texts = [
        f"Home\nAbout\n{make_random_text(n, 12)}\n{make_random_text(0, 20)}"
        for n in range(1, 400)
    ]
    assert_matches_reference(spark, [*texts, "Home\nalone", "x\n" * 150], 1, 8)


def test_removes_short_boilerplate_but_keeps_short_repeats_within_a_document(spark):
    bodies = [make_random_text(n, 12) for n in range(1, 6)]
    repetitive_text = "\n".join(["la"] * 9)
    docs = make_documents(
        spark, [*(f"{body}\nShare this" for body in bodies), repetitive_text]
    )
    expected = [f"{bodies[0]}\nShare this", *bodies[1:], repetitive_text]
    query_result = queries.repeated_line_removal(spark, {"documents": docs})
    for result in (query_result, stages.drop_repeated_lines(spark, docs, {})):
        assert [row["text"] for row in collect_sorted_by_id(result)] == expected


def test_deduplicates_short_multiline_runs_shared_by_many_documents(spark):
    assert_matches_reference(spark, make_repeated_line_texts(40), 2, 8, 5)


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    line = make_random_text(1, 20)
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, line), (1, line), (1, line), (2, f"a\n{line}\nb")],
    )
    rows = collect_sorted_by_id(
        remove_repeated_lines(corpora.with_conflicting_columns(docs))
    )
    assert [row["kept"] for row in rows] == [line, line, "a\nb", ""]
    corpora.assert_conflicting_columns_preserved(rows)


def test_empty_input(spark):
    assert remove_repeated_lines(make_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


def test_sample_corpus_matches_reference(spark, tiny_tables):
    texts = [doc["text"] for doc in corpora.read_sorted_rows(tiny_tables, "documents")]
    rows = collect_sorted_by_id(queries.repeated_line_removal(spark, tiny_tables))
    assert [
        non_blank_lines(row["text"]) for row in rows
    ] == brute_force.deduplicate_lines(texts, 1, 50, 5)
    assert any(row["n_removed"] for row in rows)
