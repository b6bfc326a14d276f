"""Corpus pipeline stages. Each stage consumes the output of the previous one."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.text import column
from martloom.llm import recipe
from martloom.llm.corpus import WORD_PATTERN
from martloom.llm.jaccard import find_near_duplicates
from martloom.llm.line_dedup import remove_repeated_lines
from martloom.llm.mixing import repeat_rows
from martloom.scratch import materialize_with_cleanup
from martloom.sources.tables import Source, read_table

Stage = Callable[[SparkSession, DataFrame, Source], DataFrame]


def _pack_passthrough_columns(
    docs: DataFrame, *input_cols: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Alias all columns except ``input_cols`` to avoid name collisions inside an operator.

    Returns the renamed DataFrame and a function that restores the original columns.
    """
    passthrough_cols = [name for name in docs.columns if name not in input_cols]
    aliases = {name: f"carried_{index}" for index, name in enumerate(passthrough_cols)}
    restored_cols = [
        column(aliases.get(name, name)).alias(name) for name in docs.columns
    ]
    renamed = docs.toDF(*(aliases.get(name, name) for name in docs.columns))
    return renamed, lambda df: df.select(*restored_cols)


def drop_poor_documents(
    spark: SparkSession, docs: DataFrame, source: Source
) -> DataFrame:
    """Return the rows that pass the quality filter, unchanged. Null and empty texts are dropped."""
    renamed, restore = _pack_passthrough_columns(docs, "doc_id", "text")
    return restore(
        recipe.with_quality_verdicts(
            renamed, read_table(spark, source, "labels")
        ).filter("kept")
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, source: Source
) -> DataFrame:
    """Remove later occurrences of repeated line runs and update ``n_chars``.

    Documents that lose all their words are dropped. Unmodified documents are kept, even if their
    text is null.
    """
    renamed, restore = _pack_passthrough_columns(docs, "doc_id", "text", "n_chars")
    is_modified = F.size("spans") > 0
    new_values = {"text": F.col("kept"), "n_chars": F.length("kept")}
    updates = {
        name: F.when(is_modified, new_values[name].cast(dtype)).otherwise(F.col(name))
        for name, dtype in docs.dtypes
        if name in new_values
    }
    deduplicated = remove_repeated_lines(
        renamed, min_documents=recipe.BOILERPLATE_MIN_DOCUMENTS
    )
    return restore(
        deduplicated.filter(
            ~is_modified | F.col("kept").rlike(WORD_PATTERN)
        ).withColumns(updates)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: Source
) -> DataFrame:
    """Return the row with the smallest id from each near-duplicate group, unchanged."""
    return find_near_duplicates(docs).keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source: Source) -> DataFrame:
    """Emit each row, unchanged, once per copy in the mix plan. Null counts as its own source."""
    renamed, restore = _pack_passthrough_columns(docs, "doc_id", "text", "source")
    return restore(repeat_rows(recipe.with_mix_copies(renamed)))


def pack_sequences(spark: SparkSession, docs: DataFrame, source: Source) -> DataFrame:
    """Tokenize all rows and pack their pieces into sequences. Duplicate rows are each packed."""
    return recipe.build_packed_pieces(docs)


def run_stages(
    spark: SparkSession, source: Source, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on ``documents``, writing each result to Parquet and reading it back.

    A stage's intermediate data is deleted as soon as its result is materialized.
    """
    docs = read_table(spark, source, "documents")
    for name, stage in stages:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, source), name
        )
    return docs
