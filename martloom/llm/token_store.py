"""Write and read a corpus as compressed token ids.

A store is a directory with two Parquet tables, so Spark commits it safely on any file system:

- ``segments``: runs of consecutive, complete documents. Each row has its ``shard``, its token
  offset within the shard (``first``), its token count (``n_ids``), the documents' ``doc_ids`` and
  ``lengths``, the encoded ``blocks`` (see ``pfor``), and their offsets (``block_starts``).
- ``shards``: each shard's ``origin``, the total token count of the preceding shards. This table is
  written last, so its presence marks the store as complete.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.llm.arrays import lengths_to_offsets, iter_chunk_bounds, to_list_array
from martloom.llm.corpus import body, key_columns, releasing_shuffles
from martloom.llm.pfor import BLOCK_SIZE, decode, encode
from martloom.llm.tokenizing import DocumentEncoder, serialize_token_ids
from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

IDS_PER_SEGMENT = 2**16

_SEGMENT_SCHEMA = (
    "shard int, first bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block_starts array<int>, blocks binary"
)
# Segments are large and already compressed, and readers hold an entire row group in memory.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "4",
}


def _encode_segments(
    encoder: DocumentEncoder, percentile: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_single_row_list(values: np.ndarray | pa.Array) -> pa.Array:
        return to_list_array(np.array([0, len(values)]), values)

    ids_written = 0
    for batch, offsets, ids in encoder(batches):
        lengths = np.diff(offsets)
        for start, stop in iter_chunk_bounds(lengths, IDS_PER_SEGMENT):
            segment_tokens = ids[offsets[start] : offsets[stop]]
            block_starts, blocks = encode(segment_tokens, percentile)
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "first": [ids_written],
                    "n_ids": [len(segment_tokens)],
                    "doc_ids": to_single_row_list(batch["doc_id"][start:stop]),
                    "lengths": to_single_row_list(lengths[start:stop]),
                    "block_starts": to_single_row_list(block_starts.astype(np.int32)),
                    "blocks": [blocks],
                }
            )
            ids_written += len(segment_tokens)


@releasing_shuffles
def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, percentile: float = 90
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new store in ``doc_id`` order.

    Writes at most one shard per shuffle partition. All rows are written, including duplicates.
    Ties on ``doc_id`` are broken by a hash of the text, and null ids sort last. Null or empty text
    is stored as just ``end_id``, long text is never split, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    # Break ties by input partition id to avoid skew from heavily duplicated rows.
    sort_keys = ("id", "tag", "arrival")
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), *key_columns(), body())
        .withColumn("arrival", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "body", F.spark_partition_id().alias("shard"))
    )
    encode_partition = partial(
        _encode_segments, DocumentEncoder(spark, tokenizer, end_id), percentile
    )
    sorted_docs.mapInArrow(encode_partition, _SEGMENT_SCHEMA).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).parquet(f"{path}/segments")

    shard_sizes = (
        _read_segments(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shard_sizes.select("shard", shard_offset.alias("origin")).write.parquet(
        f"{path}/shards"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read segments with their global token offset as ``start``. Broadcasts one row per shard."""
    shards = spark.read.schema("shard int, origin bigint").parquet(f"{path}/shards")
    segments = _read_segments(spark, path).join(F.broadcast(shards), "shard")
    return segments.withColumn("start", F.col("origin") + F.col("first"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*batch.columns, strict=True)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``(doc_id, start, ids)`` rows, where ``start`` is the global token offset.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, doc_ids, lengths, block_starts, blocks in _iter_rows(batches):
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            ids = decode(block_starts.values.to_numpy(), blocks.as_buffer())
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                serialize_token_ids(offsets, ids),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    segments = _read_segments_with_offsets(spark, path)
    return segments.select(
        "start", "doc_ids", "lengths", "block_starts", "blocks"
    ).mapInArrow(decode_documents, "doc_id bigint, start bigint, ids binary")


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one ``(start, ids)`` row per overlapping segment.

    Only blocks that overlap the range are decoded.
    """

    def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for offset, n_ids, block_starts, blocks in _iter_rows(batches):
            low = max(0, start - offset.as_py())
            high = min(n_ids.as_py(), stop - offset.as_py())
            selected_starts = block_starts.values.to_numpy()[
                low // BLOCK_SIZE : (high - 1) // BLOCK_SIZE + 1
            ]
            ids = decode(selected_starts, blocks.as_buffer())[low % BLOCK_SIZE :][
                : high - low
            ]
            yield pa.record_batch(
                {"start": [offset.as_py() + low], "ids": [ids.tobytes()]}
            )

    segment_start = F.col("start")
    segment_end = F.col("start") + F.col("n_ids")
    overlaps_range = F.greatest(segment_start, F.lit(start)) < F.least(
        segment_end, F.lit(stop)
    )
    segments = _read_segments_with_offsets(spark, path).filter(overlaps_range)
    return segments.select("start", "n_ids", "block_starts", "blocks").mapInArrow(
        decode_range, "start bigint, ids binary"
    )
