"""Select the top rows of a table or group. All operators reduce the data before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.functions.text import column


def filter_extreme_rows(
    df: DataFrame, measure_col: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return all rows whose measure equals the global ``F.min`` or ``F.max``. Nulls never match."""
    return df.filter(F.col(measure_col) == df.agg(agg_func(measure_col)).scalar())


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within each input partition first, so a group of any size shuffles at
    most ``limit`` rows per partition to the task that ranks it.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any per-key ``aggregates``.

    Nulls sort lowest. Ties are broken by the remaining columns, so the result is deterministic.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*map(column, (*order_by, *other_cols)))).alias("__latest")
    aggregated_df = df.groupBy(*keys).agg(latest, *aggregates)
    output_cols = [
        column(name) if name in keys else F.col("__latest")[name].alias(name)
        for name in df.columns
    ]
    return aggregated_df.select(*output_cols, *aggregated_df.columns[len(keys) + 1 :])
