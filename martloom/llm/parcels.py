"""Shuffle large numbers of small records as compressed binary payloads.

A corpus has about as many suffixes, windows or shingles as words, and Spark's per-row overhead is
several times the size of such a record. Each task therefore packs its records for a bucket into a
single binary payload, and Spark groups the payloads. Buckets have a bounded size, so their number
grows with the input. Beyond ``FAN_OUT`` buckets, payloads would hold too few records to amortise
the overhead, so the shuffle runs in multiple stages: payloads are first routed to bucket ranges,
where they are merged and repartitioned.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martloom.llm.arrays import find_run_bounds
from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

FAN_OUT = 2048
PAYLOAD_SCHEMA = "slot bigint, parcel binary"

_PAYLOAD_ARROW_SCHEMA = pa.schema({"slot": pa.int64(), "parcel": pa.binary()})


class ShufflePartitioner(Protocol):
    """Partitions and serializes one record type. Both methods must be deterministic."""

    buckets: int

    def pack(self, records, stride: int) -> Iterable[tuple[int, bytes]]:
        """Yield one ``(bucket // stride, payload)`` pair per non-empty bucket range."""

    def combine(self, payloads: list[bytes]):
        """Deserialize the payloads and merge their records."""


class ModuloPartitioner:
    """Partitions and serializes Arrow tables by an integer column modulo ``buckets``."""

    def __init__(self, column: str, buckets: int):
        self.buckets, self._column = buckets, column

    def pack(self, records: pa.Table, stride: int) -> Iterator[tuple[int, bytes]]:
        range_ids = records[self._column].to_numpy() % self.buckets // stride
        order = np.argsort(range_ids, kind="stable")
        for start, stop in pairwise(find_run_bounds(range_ids[order])):
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), records.schema
            ) as writer:
                writer.write_table(records.take(order[start:stop]))
            yield int(range_ids[order[start]]), sink.getvalue().to_pybytes()

    def combine(self, payloads: list[bytes]) -> pa.Table:
        tables = (
            pa.ipc.open_stream(payload).read_all() for payload in sorted(payloads)
        )
        return pa.concat_tables(tables).combine_chunks()


def _partition_records(packer: ShufflePartitioner, stride: int, records) -> pa.Table:
    """Pack records by bucket range, salting by content hash across each range's ``stride`` slots."""
    rows = [
        {
            "slot": range_id * stride + zlib.crc32(payload[-256:]) % stride,
            "parcel": payload,
        }
        for range_id, payload in packer.pack(records, stride)
    ]
    return pa.Table.from_pylist(rows, _PAYLOAD_ARROW_SCHEMA)


def _apply_per_slot(
    payloads: DataFrame, packer: ShufflePartitioner, func: Callable, schema: str
) -> DataFrame:
    def process_slot(group: pa.Table) -> pa.Table:
        return func(packer.combine(group["parcel"].to_pylist()))

    return payloads.groupBy("slot").applyInArrow(process_slot, schema)


def _routing_strides(packer: ShufflePartitioner) -> list[int]:
    """Return the number of buckets per range at each shuffle stage. The last is always 1."""
    strides = [1]
    while strides[0] * FAN_OUT < packer.buckets:
        strides.insert(0, strides[0] * FAN_OUT)
    return strides


def pack_records(packer: ShufflePartitioner, records) -> pa.Table:
    """Serialize a chunk of records into rows of ``PAYLOAD_SCHEMA``."""
    return _partition_records(packer, _routing_strides(packer)[0], records)


def map_to_payloads(
    rows: DataFrame,
    map_func: Callable[[Iterator[pa.RecordBatch]], Iterable],
    packer: ShufflePartitioner,
) -> DataFrame:
    """Map ``rows`` to record chunks of bounded size with ``map_func`` and pack them into payloads.

    Row order must be deterministic so that a retried task emits the same payloads.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in map_func(batches):
            yield from pack_records(packer, records).to_batches()

    return rows.mapInArrow(pack, PAYLOAD_SCHEMA)


def route_to_buckets(payloads: DataFrame, packer: ShufflePartitioner) -> DataFrame:
    """Run every shuffle stage except the last, so that each ``slot`` identifies one bucket."""
    for stride in _routing_strides(packer)[1:]:
        payloads = _apply_per_slot(
            payloads,
            packer,
            partial(_partition_records, packer, stride),
            PAYLOAD_SCHEMA,
        )
    return payloads


def deliver(
    payloads: DataFrame,
    packer: ShufflePartitioner,
    reduce_func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Group records by bucket and apply ``reduce_func`` to each, producing rows of ``schema``."""
    return _apply_per_slot(
        route_to_buckets(payloads, packer), packer, reduce_func, schema
    )
