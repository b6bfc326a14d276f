import math
from collections import Counter
from itertools import zip_longest

import pytest
from pyspark.sql import functions as F

from martloom.llm import queries, recipe
from martloom.llm.quality import fit_ratios, evaluate_quality
from tests.building import make_df
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    make_documents,
    make_random_text,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def assert_counts_match_reference(rows, texts):
    for row, text in zip(rows, texts, strict=True):
        counts = brute_force.quality_counts(text)
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])


def test_edge_case_counts_match_reference(spark):
    repeated_phrase = make_random_text(1, 5)
    texts = [
        *corpora.make_edge_case_texts(),
        *(make_random_text(2, count) for count in (4, 5, 9, 10)),
        *(
            f"{repeated_phrase} {make_random_text(3, count)} {repeated_phrase}"
            for count in (39, 40)
        ),
        "a a a a a a",
        "x\n\n \n \nx\nx \nx\r\n#*$%&|<>@\n",
    ]
    rows = collect_sorted_by_id(
        recipe.with_quality_verdicts(
            make_documents(spark, texts), make_df(spark, LABELS_SCHEMA, [])
        )
    )
    assert_counts_match_reference(rows, texts)
    assert all(row["kept"] != row["base_failed"] for row in rows)


def test_score_is_mean_ngram_log_ratio(spark):
    texts = [
        make_random_text(seed, 40, vocabulary=3 + seed % 2 * 3) for seed in range(20)
    ]
    docs = make_documents(spark, texts)
    ratios = fit_ratios(docs, docs.where("doc_id % 2 = 0"), smoothing=1.0)
    ngrams = [
        [*words, *zip_longest(words, words[1:])] for words in map(str.split, texts)
    ]
    raw_counts, target_counts = (
        Counter(gram for doc_ngrams in corpus for gram in doc_ngrams)
        for corpus in (ngrams, ngrams[::2])
    )
    target_fraction = target_counts.total() / raw_counts.total()
    for row, doc_ngrams in zip(
        collect_sorted_by_id(evaluate_quality(docs, ratios)), ngrams, strict=True
    ):
        log_ratio = sum(
            math.log(
                (target_counts[gram] + 1) / (raw_counts[gram] * target_fraction + 1)
            )
            for gram in doc_ngrams
        )
        assert row["score"] == pytest.approx(log_ratio / len(doc_ngrams), abs=1e-3)
        assert row["score"] > 0 if row["doc_id"] % 2 == 0 else row["score"] < 0


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = make_random_text(1, 50)
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, text), (1, text), (2, None), (None, text)]
    )
    labels = make_df(
        spark, LABELS_SCHEMA, [(1, 1, None), (1, 1, 0), (2, None, None), (None, 1, 0)]
    )
    rows = collect_sorted_by_id(
        recipe.with_quality_verdicts(corpora.with_conflicting_columns(docs), labels)
    )
    assert [row["kept"] for row in rows] == [True, True, False, True]
    corpora.assert_conflicting_columns_preserved(rows)


def test_empty_input(spark):
    assert (
        recipe.with_quality_verdicts(
            make_df(spark, DOCUMENTS_SCHEMA, []), make_df(spark, LABELS_SCHEMA, [])
        ).collect()
        == []
    )


def test_sample_corpus_is_scored_without_python_udfs_or_shuffles(
    spark, tiny_tables, capsys
):
    result = queries.quality_verdicts(spark, tiny_tables)
    texts = [doc["text"] for doc in corpora.read_sorted_rows(tiny_tables, "documents")]
    assert_counts_match_reference(collect_sorted_by_id(result), texts)
    result.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_verdicts_agree_with_held_out_labels(spark, larger_tables):
    docs, labels = (
        spark.read.parquet(f"{larger_tables}/{n}.parquet")
        for n in ("documents", "labels")
    )
    is_held_out = F.xxhash64("doc_id") % 2 == 0
    scored_docs = recipe.with_quality_verdicts(docs, labels.where(~is_held_out)).where(
        ~F.col("base_failed")
    )
    grouped_by_label = scored_docs.join(labels.where(is_held_out), "doc_id").groupBy(
        "quality", "toxic"
    )
    pass_rates = {
        row[:2]: row[2]
        for row in grouped_by_label.agg(F.avg(F.col("kept").cast("int"))).collect()
    }
    assert pass_rates[1, 0] >= 0.98 and pass_rates[0, 0] <= 0.1
