"""Deduplicate redelivered rows in a stream."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from groups.aggregate([]).to_batches()


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, regardless of how late its duplicates arrive.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a burst of duplicates of one row
    would all go to one task. To avoid this skew, deduplicate each Arrow batch before the shuffle.
    """
    return df.mapInArrow(_deduplicate_within_batches, df.schema).dropDuplicates(
        list(keys)
    )
