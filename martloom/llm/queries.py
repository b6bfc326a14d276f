"""Queries that run each operator on its full table with production settings and summarize it.

The summaries are compact, but detailed enough to compare two runs or audit one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm import recipe
from martloom.llm.corpus import text_or_empty, extract_words
from martloom.llm.graph_search import search_graph
from martloom.llm.jaccard import find_near_duplicates
from martloom.llm.line_dedup import remove_repeated_lines
from martloom.llm.neighbour_graph import build_graph
from martloom.llm.substring_dedup import remove_repeated_words
from martloom.llm.suffix_dedup import remove_repeated_bytes
from martloom.llm.token_store import read_documents, write_tokens
from martloom.llm.tokenizing import resolve_tokenizer_path
from martloom.llm.url_filter import classify_urls, learn_templates, looks_like_spam
from martloom.scratch import scratch_path
from martloom.sources.tables import Source, read_table


def repeated_byte_removal(spark: SparkSession, source: Source) -> DataFrame:
    """Count each document's bytes covered by 200-byte substrings that also occur elsewhere."""
    deduplicated = remove_repeated_bytes(read_table(spark, source, "documents"))
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_line_removal(spark: SparkSession, source: Source) -> DataFrame:
    """Return each text without later occurrences of repeated line runs, plus removal counts."""
    docs = read_table(spark, source, "documents")
    deduplicated = remove_repeated_lines(
        docs, min_documents=recipe.BOILERPLATE_MIN_DOCUMENTS
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        F.size(F.split(text_or_empty(), "\n")).cast("bigint").alias("n_lines"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_runs"),
        F.col("kept").alias("text"),
    )


def nearest_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours for each id divisible by 100."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % recipe.QUERY_ID_MODULUS == 0)
    return search_graph(queries, build_graph(embeddings))


def repeated_word_removal(spark: SparkSession, source: Source) -> DataFrame:
    """Count each document's words covered by 20-word sequences with an earlier occurrence."""
    deduplicated = remove_repeated_words(read_table(spark, source, "documents"))
    with_words = deduplicated.select(
        "doc_id", "text", "spans", extract_words("kept").alias("left")
    )
    n_remaining = F.size("left").cast("bigint")
    n_words = F.when(F.size("spans") == 0, n_remaining).otherwise(
        F.size(extract_words())
    )
    word_counts = with_words.select(
        "doc_id",
        n_words.alias("n_words"),
        n_remaining.alias("n_left"),
        F.sha2(F.concat_ws(" ", "left"), 256).alias("kept_sha256"),
    )
    n_removed = (F.col("n_words") - F.col("n_left")).alias("n_removed")
    return word_counts.select("doc_id", "n_words", n_removed, "kept_sha256")


def token_round_trip(
    spark: SparkSession,
    source: Source,
    path: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a token store at ``path``, then read them back and summarize each."""
    path = path or scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(recipe.STORE_TOKENIZER, tokenizers)
    write_tokens(
        read_table(spark, source, "documents"),
        path,
        tokenizer_path,
        recipe.EOS_TOKEN_ID,
    )
    return read_documents(spark, path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's quality metrics, filter flags and similarity to trusted documents."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return recipe.with_quality_verdicts(docs, labels).select(
        "doc_id", *metric_cols, "base_failed", "kept", "score"
    )


def packed_pieces(
    spark: SparkSession, source: Source, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return recipe.build_packed_pieces(
        read_table(spark, source, "documents"), tokenizers
    ).drop("ids")


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    docs = read_table(spark, source, "documents")
    mix_plan = recipe.with_mix_copies(docs.select("doc_id", "text", "source"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each page's URL using the URL rules and templates learned from page content."""
    pages = read_table(spark, source, "pages")
    templates = learn_templates(pages, looks_like_spam(F.col("html")))
    classified = classify_urls(
        pages.select("page_id", "url"), templates, recipe.URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard threshold 0.75, five-word shingles)."""
    return find_near_duplicates(read_table(spark, source, "documents")).for_each_row()
