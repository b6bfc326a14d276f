"""Shared conventions and helpers for document operators.

A document DataFrame has an integer ``doc_id``, a string ``text``, and any additional columns.

- Null text is treated as an empty string.
- The *document key* consists of the ID and a hash of the text. Documents are ordered by key, with
  null IDs last. Rows with the same ID but different text remain distinct, and rows with the same
  ID and text get identical results.
- Additional columns pass through unchanged, unless replaced by a result column of the same name.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.scratch import unique_name
from martloom.session import session_settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\x0b\x0c\r"
DOCUMENT_KEY = ("id", "tag")

_MAX_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str = "text") -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def key_columns(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Return the two non-null integer columns that form the document key."""
    doc_id = F.col(id_col).cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID_SENTINEL)).alias("id"),
        F.xxhash64(doc_id.isNull(), text_or_empty(text_col)).alias("tag"),
    ]


def body() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text_or_empty().cast("binary").alias("body")


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to size their tasks."""
    return docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def join_on_document_key(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs_df`` to ``results_df``, which must have at most one row per document key."""
    result_cols = [name for name in results_df.columns if name not in DOCUMENT_KEY]
    left = unique_name("docs")
    right = unique_name("findings")
    join_keys = key_columns(f"{left}.doc_id", f"{left}.text")
    conditions = [
        key == F.col(f"{right}.{name}")
        for name, key in zip(DOCUMENT_KEY, join_keys, strict=True)
    ]
    joined_df = (
        docs_df.drop(*result_cols)
        .alias(left)
        .join(results_df.alias(right), conditions, how)
    )
    return joined_df.select(f"{left}.*", *(f"{right}.{name}" for name in result_cols))


def releasing_shuffles[**Arguments, Result](
    operator: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate ``operator`` so Spark deletes each step's shuffle files once it is materialized.

    This limits peak disk usage to that of the largest step. The operator's first argument must be
    a DataFrame.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> Result:
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return operator(df, *args, **kwargs)

    return wrapper
