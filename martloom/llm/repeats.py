"""Find hashed document features that occur more than once in the corpus.

Records are the columns of a 2D array of 64-bit integers. The rows hold the feature (one or two
rows), the document id and tag, and any details, such as a position. Occurrences of a feature are
ordered by those rows. Each task sends only its first occurrence of a feature to that feature's
bucket. The rest are known duplicates and are salted across buckets to avoid skew from hot keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from martloom.llm.arrays import combine_hashes, mix64, find_run_bounds, run_start_mask
from martloom.llm.parcels import PAYLOAD_SCHEMA, deliver, pack_records, map_to_payloads
from martloom.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

RECORDS_PER_TASK = 750_000


def _serialize_partitions(
    records: np.ndarray, partition_ids: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield a compressed payload for each partition.

    The stable sort keeps each document's records adjacent, which improves compression.
    """
    partition_ids = partition_ids.astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    )
    order = np.argsort(partition_ids, kind="stable")
    for start, stop in pairwise(find_run_bounds(partition_ids[order])):
        partition = records.take(order[start:stop], axis=1)
        yield int(partition_ids[order[start]]), zstandard.compress(
            partition.tobytes(), 1
        )


def _deserialize_records(payloads: list[bytes], rows: int) -> np.ndarray:
    arrays = (
        np.frombuffer(zstandard.decompress(payload), np.int64)
        for payload in sorted(payloads)
    )
    return np.concatenate([array.reshape(rows, -1) for array in arrays], axis=1)


class _FeaturePartitioner:
    """Partitions records by feature. The last array row flags known duplicates."""

    def __init__(self, buckets: int, feature_rows: int, rows: int, spare_first: bool):
        self.buckets = buckets
        self._feature_rows = feature_rows
        self._rows = rows
        self._spare_first = spare_first

    def _groups(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate duplicate indices sorted by feature, and a mask of group starts."""
        order = np.argsort(records[0])
        is_start = run_start_mask(records[0][order])
        order = order[~(is_start & np.roll(is_start, -1))]
        features = records[: self._feature_rows].take(order, axis=1)
        if (run_start_mask(*features) != run_start_mask(features[0])).any():
            full_key_order = np.lexsort(features)
            order = order[full_key_order]
            features = features[:, full_key_order]
        return order, run_start_mask(*features)

    def mark(self, records: np.ndarray) -> np.ndarray:
        """Flag duplicates in place and return the indices of records with an earlier occurrence."""
        order, is_start = self._groups(records)
        starts = np.flatnonzero(is_start)
        group_ids = np.cumsum(is_start) - 1
        is_first = np.ones(len(order), bool)
        for row in records[self._feature_rows : -1]:
            values = np.where(is_first, row[order], np.iinfo(np.int64).max)
            is_first &= values == np.minimum.reduceat(values, starts)[group_ids]
        is_duplicate = (
            ~is_first
            if self._spare_first
            else np.logical_or.reduceat(~is_first, starts)[group_ids]
        )
        records[-1, order[is_duplicate]] = 1
        return order[~is_first]

    def pack(self, records: np.ndarray, stride: int) -> Iterator[tuple[int, bytes]]:
        duplicates = self.mark(records)
        hashes = mix64(records[0])
        hashes[duplicates] = combine_hashes(
            hashes[duplicates],
            *records[self._feature_rows : -1].take(duplicates, axis=1),
        )
        return _serialize_partitions(records, hashes % self.buckets // stride)

    def combine(self, payloads: list[bytes]) -> np.ndarray:
        return _deserialize_records(payloads, self._rows)


class _DocumentPartitioner:
    """Partitions records by document. The first two array rows must be the id and tag."""

    def __init__(self, buckets: int, rows: int):
        self.buckets, self._rows = buckets, rows

    def pack(self, records: np.ndarray, stride: int) -> Iterator[tuple[int, bytes]]:
        return _serialize_partitions(
            records, combine_hashes(records[0], records[1]) % self.buckets // stride
        )

    def combine(self, payloads: list[bytes]) -> np.ndarray:
        return _deserialize_records(payloads, self._rows)


def _chunk_records(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield records in task-sized chunks, appending a row of zeros for the duplicate flags."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(np.pad(array, ((0, 1), (0, 0))))
        size += array.shape[1]
        if size >= RECORDS_PER_TASK:
            chunk = np.concatenate(buffer, axis=1)
            buffer = []
            size = 0
            yield chunk
    if size:
        yield np.concatenate(buffer, axis=1)


def _deduplicate_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first row for each document key within a partition."""
    seen = set()
    for batch in batches:
        is_new = []
        for key in zip(batch["id"].to_pylist(), batch["tag"].to_pylist(), strict=True):
            is_new.append(key not in seen)
            seen.add(key)
        yield batch if all(is_new) else batch.filter(is_new)


def find_repeats(
    docs: DataFrame,
    describe: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    report: Callable[[np.ndarray], pa.Table],
    schema: str,
    *,
    expected: float,
    feature_rows: int = 1,
    detail_rows: int = 0,
    spare_first: bool = False,
) -> DataFrame:
    """Extract records from keyed ``docs`` with ``describe`` and pass duplicates to ``report``.

    ``expected`` is the estimated record count. A record is a duplicate if its feature has another
    occurrence, or an earlier one when ``spare_first`` is set. Each ``report`` call receives all
    duplicates for a subset of documents, in arbitrary order and without the feature rows.
    Duplicate input rows count as one occurrence, which ``report`` may receive more than once.
    """
    buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(expected / RECORDS_PER_TASK),
    )
    by_document = _DocumentPartitioner(buckets, 2 + detail_rows)
    by_feature = _FeaturePartitioner(
        buckets, feature_rows, feature_rows + 3 + detail_rows, spare_first
    )

    def pack_duplicates(records: np.ndarray) -> pa.Table:
        by_feature.mark(records)
        return pack_records(
            by_document, records[feature_rows:-1].compress(records[-1] == 1, axis=1)
        )

    payloads = map_to_payloads(
        docs,
        lambda batches: _chunk_records(describe(_deduplicate_partition(batches))),
        by_feature,
    )
    return deliver(
        deliver(payloads, by_feature, pack_duplicates, PAYLOAD_SCHEMA),
        by_document,
        report,
        schema,
    )
