"""Data quality profiling for tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, TimestampType

from martloom.functions.numbers import sum_or_zero
from martloom.functions.text import column


def _as_text(field: StructField) -> Column:
    """Convert a column to a string representation that keeps distinct values distinct."""
    value = column(field.name)
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(value).cast("string")
    return (
        F.hex(value) if isinstance(field.dataType, BinaryType) else value.cast("string")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for each column.

    String columns also get a blank count and maximum length. The table is scanned once regardless
    of its width. Values are partially aggregated before the shuffle, which distributes each
    column's distinct values across all tasks.
    """
    col_names = F.lit(df.columns)
    is_string = F.lit([isinstance(field.dataType, StringType) for field in df.schema])
    unpivoted_df = df.select(
        F.posexplode(F.array(*map(_as_text, df.schema))).alias("index", "value"),
        F.lit(1).alias("copies"),
    )
    # Add a zero-count placeholder per column so an empty table still reports all its columns.
    placeholders_df = df.sparkSession.range(0, len(df.columns), 1, 1).select(
        F.col("id").cast("int"), F.lit(None).cast("string"), F.lit(0)
    )
    index = F.col("index")
    value = F.col("value")
    frequency = F.col("copies")
    return (
        unpivoted_df.union(placeholders_df)
        .groupBy(index, value)
        .agg(F.sum(frequency).alias("copies"))
        .groupBy(index)
        .agg(
            col_names[index].alias("column_name"),
            F.sum(frequency).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.when(
                is_string[index], sum_or_zero(F.when(F.trim(value) == "", frequency))
            ).alias("blank_count"),
            F.when(is_string[index], F.max(F.length(value))).alias("max_length"),
        )
        .drop("index")
    )


def compute_key_coverage(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return one row counting ``children``, ``parents``, ``orphans`` and ``childless`` parents.

    Both tables are counted per key in a single aggregation, avoiding join skew from hot keys.
    """
    tagged_df = child_df.select(
        key, F.lit(1).alias("children"), F.lit(0).alias("parents")
    ).union(parent_df.select(key, F.lit(0), F.lit(1)))
    child_count = F.col("children")
    parent_count = F.col("parents")
    totals = [
        sum_or_zero(child_count).alias("children"),
        sum_or_zero(parent_count).alias("parents"),
    ]
    key_counts_df = tagged_df.groupBy(key).agg(*totals)
    return key_counts_df.agg(
        *totals,
        sum_or_zero(F.when(parent_count == 0, child_count)).alias("orphans"),
        sum_or_zero(F.when(child_count == 0, parent_count)).alias("childless"),
    )


def find_frequent_values(df: DataFrame, col_name: str, min_support: float) -> DataFrame:
    """Return ``(value, occurrences)`` for values in at least ``min_support`` of the non-null rows.

    The first pass finds candidates using a sketch of ``1 / min_support`` counters, and the second
    counts only those candidates. The result is exact, and other values are never shuffled.
    """
    values_df = df.select(column(col_name).alias("value")).dropna()
    candidates = values_df.stat.freqItems(["value"], min_support).first()[0]
    candidate = F.when(F.col("value").isin(candidates), F.col("value"))
    counts_df = values_df.groupBy(candidate.alias("value")).agg(
        F.count("*").alias("occurrences")
    )
    total = values_df.agg(F.count("*")).scalar()
    return counts_df.dropna().filter(F.col("occurrences") / total >= min_support)
