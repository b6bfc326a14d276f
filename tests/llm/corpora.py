"""Small synthetic test corpora with generated words, duplicates and low-quality text."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "tag",
    "body",
    "row",
    "cell",
    "node",
    "group",
    "start",
    "position",
    "a.b",
)


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Return ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_texts(long_words: int = 30_000) -> list[str | None]:
    """Return duplicate, near-duplicate, overlapping, periodic, very long, blank and null texts."""
    passage = make_random_text(1, 60)
    article = make_random_text(2, 300)
    return [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        article,
        article,
        article.upper(),
        article.replace(" ", " \t"),
        replace_random_words(article, 3, 4),
        f"{make_random_text(4, 80)} {passage} {make_random_text(5, 30)}",
        f"{passage}\n{make_random_text(6, 50)}\n{passage}",
        "é😀 ж\u00a0" * 150,
        "a" * 700,
        "tick tock " * 90,
        make_random_text(7, 400, vocabulary=2),
        f"{make_random_text(8, long_words)} {passage}",
        *(make_random_text(seed, seed * 3) for seed in range(10, 30)),
    ]


def make_documents(
    spark: SparkSession, texts: list[str | None], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with IDs from 0, out of order and spread across partitions."""
    df = make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))[::-1])
    return df.repartition(num_partitions, "doc_id")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts, sorted by ``key`` in ascending order with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def read_sorted_rows(data_dir: str, table: str, key: str = "doc_id") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").sort_by(key).to_pylist()
