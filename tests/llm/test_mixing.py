import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martloom.llm import queries, recipe
from martloom.llm.mixing import plan_mix, repeat_rows
from tests.building import make_df
from tests.llm import brute_force, corpora
from tests.llm.corpora import DOCUMENTS_SCHEMA, collect_sorted_by_id, make_random_text


def totals(rows, value_fn):
    sums = Counter()
    for row in rows:
        sums[row["source"]] += value_fn(row)
    return sums


def assert_near_targets(rows):
    assert all(row["size"] == len(brute_force.words_of(row["text"])) for row in rows)
    assert all(
        math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 2
        for row in rows
    )
    source_sizes = totals(rows, lambda row: row["size"])
    sampled_sizes = totals(rows, lambda row: row["size"] * row["copies"])
    for source, target in brute_force.mixing_targets(source_sizes).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {source_sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_and_capped_sources_meet_targets_deterministically(spark):
    sources = ["hot"] * 5 + ["Z", "a", "é", "", None, "z", "z"]
    rows = [(n, make_random_text(n, n % 37), sources[n % 12]) for n in range(900)]
    rows += [
        (900, None, "wordless"),
        (901, make_random_text(1, 3), "tiny"),
        (902, make_random_text(2, 9000), "long"),
    ]
    mix_plan = collect_sorted_by_id(
        recipe.with_mix_copies(make_df(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert_near_targets(mix_plan)
    assert (
        collect_sorted_by_id(
            recipe.with_mix_copies(
                make_df(spark, DOCUMENTS_SCHEMA, rows[::-1]).repartition(5)
            )
        )
        == mix_plan
    )


def test_share_constraint_scales_rates_equally_across_sources(spark):
    rows = [(n, make_random_text(n, 10), "ab"[n % 2]) for n in range(400)] + [
        (400, "unwanted", "c")
    ]
    is_favoured = (F.col("doc_id") % 8).isin(0, 1, 3)
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    mix_plan = plan_mix(
        docs, {"a": 3, "b": 2}, max_copies=9, shares=[(is_favoured, 0.6)]
    )
    plan_rows = collect_sorted_by_id(mix_plan.withColumn("favoured", is_favoured))
    planned_sizes = totals(plan_rows, lambda row: row["size"] * row["rate"])
    assert planned_sizes == pytest.approx({"a": 0.6 * 4001, "b": 0.4 * 4001, "c": 0})
    assert sum(
        r["size"] * r["rate"] for r in plan_rows if r["favoured"]
    ) == pytest.approx(0.6 * 4001)
    rates = {(row["source"], row["favoured"]): row["rate"] for row in plan_rows}
    assert rates["a", True] / rates["a", False] == pytest.approx(
        rates["b", True] / rates["b", False]
    )
    copies = Counter(row.doc_id for row in repeat_rows(mix_plan).collect())
    assert copies == +Counter({row["doc_id"]: row["copies"] for row in plan_rows})


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "a b", "s"), (1, "a b", "s"), (None, "c d e f", "s")],
    )
    rows = collect_sorted_by_id(
        recipe.with_mix_copies(corpora.with_conflicting_columns(docs))
    )
    assert [row["copies"] for row in rows] in ([1, 1, 2], [2, 2, 1])
    corpora.assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_yields_zero_copies(spark, rows):
    mix_plan = recipe.with_mix_copies(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert [(row.target, row.copies) for row in mix_plan.collect()] == [(0.0, 0)] * len(
        rows
    )


def test_sample_corpus_meets_targets(spark, sample_tables):
    docs = corpora.read_sorted_rows(sample_tables, "documents")
    rows = collect_sorted_by_id(queries.source_mix(spark, sample_tables))
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert_near_targets([doc | row for doc, row in zip(docs, rows, strict=True)])
