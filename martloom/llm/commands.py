"""What ``python -m martloom.llm`` can run. Each command reads Parquet and writes a new folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm import recipe, stages
from martloom.llm.graph_search import search_graph
from martloom.llm.jaccard import find_near_duplicates
from martloom.llm.mixing import plan_mix, repeat_rows
from martloom.llm.neighbour_graph import NeighbourGraph, build_graph
from martloom.llm.packing import pack_documents
from martloom.llm.substring_dedup import remove_repeated_words
from martloom.llm.suffix_dedup import remove_repeated_bytes
from martloom.llm.token_store import read_documents, write_tokens
from martloom.llm.url_filter import (
    Rule,
    classify_urls,
    learn_templates,
    looks_like_spam,
)


def _write_and_reload(df: DataFrame, output: str) -> DataFrame:
    df.write.parquet(output)
    return df.sparkSession.read.parquet(output)


def filter_quality(
    spark: SparkSession, documents: str, labels: str, output: str
) -> DataFrame:
    """Keep documents similar to those labelled as high quality."""
    docs_df = spark.read.parquet(documents)
    source = {"labels": spark.read.parquet(labels)}
    return _write_and_reload(stages.drop_poor_documents(spark, docs_df, source), output)


def filter_urls(
    spark: SparkSession, pages: str, output: str, rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Specify rules as ``example.com/ads/=block``."""
    rule_parts = (
        (verdict, *rule.partition("/")) for rule, verdict in (rules or {}).items()
    )
    parsed_rules = [
        Rule(verdict, host, slash + path) for verdict, host, slash, path in rule_parts
    ]
    pages_df = spark.read.parquet(pages)
    templates = learn_templates(pages_df, looks_like_spam(F.col("html")))
    return _write_and_reload(classify_urls(pages_df, templates, parsed_rules), output)


def dedup_bytes(
    spark: SparkSession, documents: str, output: str, length: int = 200
) -> DataFrame:
    """Remove all occurrences of every repeated substring of ``length`` bytes."""
    return _write_and_reload(
        remove_repeated_bytes(spark.read.parquet(documents), length), output
    )


def dedup_words(
    spark: SparkSession, documents: str, output: str, width: int = 20
) -> DataFrame:
    """Deduplicate sequences of ``width`` words, keeping the first occurrence."""
    return _write_and_reload(
        remove_repeated_words(spark.read.parquet(documents), width), output
    )


def dedup_lines(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Deduplicate runs of consecutive lines, keeping the first occurrence."""
    return _write_and_reload(
        stages.drop_repeated_lines(spark, spark.read.parquet(documents), {}), output
    )


def dedup_documents(
    spark: SparkSession, documents: str, output: str, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    docs_df = spark.read.parquet(documents)
    return _write_and_reload(
        find_near_duplicates(docs_df, width, percent).keep_first(docs_df), output
    )


def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    weights: Mapping[str, str],
    budget: float = 1.0,
    max_copies: int = recipe.MAX_COPIES,
) -> DataFrame:
    """Upsample or downsample documents to match source weights, specified as ``books=3``."""
    docs_df = spark.read.parquet(documents)
    source_weights = {name: float(w) for name, w in weights.items()}
    plan_df = plan_mix(docs_df, source_weights, budget=budget, max_copies=max_copies)
    return _write_and_reload(repeat_rows(plan_df), output)


def tokenize(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str,
    end_id: int = recipe.EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents and write the token ids to a compressed token store."""
    write_tokens(spark.read.parquet(documents), output, tokenizer, end_id)
    return read_documents(spark, output)


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str,
    end_id: int = recipe.EOS_TOKEN_ID,
    length: int = recipe.SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents into padded training sequences."""
    packing = pack_documents(spark.read.parquet(documents), tokenizer, end_id, length)
    return _write_and_reload(packing.sequences(), output)


def index(
    spark: SparkSession, embeddings: str, output: str, degree: int = 32
) -> DataFrame:
    """Build a nearest-neighbour graph from the embeddings."""
    graph = build_graph(spark.read.parquet(embeddings), degree)
    graph.save(output)
    return graph.nodes


def search(
    spark: SparkSession, queries: str, graph: str, output: str, k: int = 10
) -> DataFrame:
    """Find each query's nearest embeddings in a neighbour graph."""
    neighbours_df = search_graph(
        spark.read.parquet(queries), NeighbourGraph.load(spark, graph), k
    )
    return _write_and_reload(neighbours_df, output)


JOBS = {
    command.__name__.replace("_", "-"): command
    for command in (
        filter_quality,
        filter_urls,
        dedup_bytes,
        dedup_words,
        dedup_lines,
        dedup_documents,
        mix,
        tokenize,
        pack,
        index,
        search,
    )
}
