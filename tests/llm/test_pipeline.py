import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martloom.llm.stages import run_stages
from martloom.scratch import materialize
from tests.building import make_df
from tests.llm import brute_force, corpora
from tests.llm.corpora import DOCUMENTS_SCHEMA, collect_sorted_by_id, make_random_text
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_quality import LABELS_SCHEMA


def run_pipeline_stages(spark, docs, source):
    """Return each stage's output rows. Every stage except the last must preserve the input schema."""
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, source))
        results[name] = collect_sorted_by_id(docs)
    return results


def ids(rows):
    return [row["doc_id"] for row in rows]


def test_every_stage_transforms_edge_case_rows(spark):
    article = make_random_text(1, 200)
    boilerplate = make_random_text(2, 30)
    rows = [
        (1, f"{article}\n{boilerplate}", "a"),
        (2, f"{make_random_text(3, 100)}\n{boilerplate}", "b"),
        (3, corpora.replace_random_words(article, 4, 1) + " " + boilerplate, "a"),
        (4, f"{article}\n{boilerplate}", None),
        (5, None, "a"),
        (6, "buy now " * 40, "b"),
        (7, make_random_text(5, 9000), None),
        (7, make_random_text(5, 9000), None),
        (None, make_random_text(6, 80), "a"),
    ]
    conflicting_outputs = {
        name: F.lit("own") for name in ("kept", "spans", "size", "copies", "score")
    }
    docs = corpora.with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    ).withColumns(conflicting_outputs)
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    results = run_pipeline_stages(
        spark, docs, {"labels": make_df(spark, LABELS_SCHEMA, [])}
    )
    assert ids(results["quality_rules"]) == [1, 2, 3, 4, 7, 7, None]
    assert ids(results["line_dedup"]) == [1, 2, 3, 7, 7, None]
    assert results["line_dedup"][1]["text"] == make_random_text(3, 100)
    assert ids(results["near_duplicates"]) == [1, 2, 7, None]
    mixed = results["source_mixing"]
    assert Counter(ids(mixed)) == {1: 2, 2: 2, 7: 1, None: 2}
    assert all(
        row["n_chars"] == len(row["text"]) and row["kept"] == "own" for row in mixed
    )
    corpora.assert_conflicting_columns_preserved(mixed)
    assert_valid_packing(
        results["packing"], [(row["doc_id"], row["text"]) for row in mixed]
    )


def test_empty_input(spark):
    source = {
        "documents": make_df(spark, DOCUMENTS_SCHEMA, []),
        "labels": make_df(spark, LABELS_SCHEMA, []),
    }
    assert run_stages(spark, source, corpus_pipeline.STAGES).collect() == []


def test_sample_corpus_end_to_end(spark, tiny_tables):
    docs = spark.read.parquet(f"{tiny_tables}/documents.parquet")
    results = run_pipeline_stages(spark, docs, tiny_tables)
    assert 0.6 * docs.count() < len(results["quality_rules"]) < docs.count()
    line_dedup_rows = results["line_dedup"]
    roots = brute_force.connected_components(
        [brute_force.shingles(row["text"]) for row in line_dedup_rows]
    )
    assert results["near_duplicates"] == [
        line_dedup_rows[root] for root in sorted(set(roots))
    ]
    deduplicated_word_count, mixed_word_count = (
        sum(len(brute_force.words_of(row["text"])) for row in results[name])
        for name in ("near_duplicates", "source_mixing")
    )
    assert mixed_word_count == pytest.approx(1.5 * deduplicated_word_count, rel=0.05)
    packing_input = [(row["doc_id"], row["text"]) for row in results["source_mixing"]]
    assert_valid_packing(results["packing"], packing_input)
    assert all(
        zlib.crc32(piece["ids"]) == piece["ids_crc32"] for piece in results["packing"]
    )
