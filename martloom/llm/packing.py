"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. Spark builds a histogram of piece
lengths, a cutting-stock solver turns it into a packing plan, and Spark ranks the pieces and assigns
each rank to a sequence in that plan. Token ids are shuffled only if the sequences are assembled.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.arrays import concat_ranges
from martloom.llm.corpus import body, key_columns, releasing_shuffles
from martloom.llm.cutting_stock import solve_cutting_stock
from martloom.llm.tokenizing import DocumentEncoder, serialize_token_ids
from martloom.operators.ordered import with_row_number
from martloom.scratch import materialize
from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_PIECE_SCHEMA = "doc_id bigint, tag bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(["units", "first", "stop", "abreast", "sequence"], pa.int64())
)


@dataclass(frozen=True)
class PackingResult:
    """Document pieces and their sequence assignments. Both DataFrames are keyed by ``piece``.

    ``pieces`` has ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, and
    ``ids`` as little-endian 32-bit integers. ``places`` has ``sequence_id`` and the ``offset``
    within that sequence.
    """

    pieces: DataFrame
    places: DataFrame
    capacity: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Assemble each sequence's ``doc_ids``, ``offsets``, unpadded ``length`` and token ``ids``.

        Token ids are padded to the capacity unless the length is a power of two.
        """
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        )
        grouped = (
            self.pieces.join(self.places, "piece")
            .groupBy("sequence_id")
            .agg(sorted_pieces.alias("members"), F.sum("length").alias("length"))
        )
        length = F.col("length")
        pad_length = (
            F.when(F.bit_count(length) == 1, 0)
            .otherwise(self.capacity - length)
            .cast("int")
        )
        padding = F.unhex(
            F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length)
        )
        # concat_ws only joins arrays of strings; casting to string and back preserves the bytes.
        token_bytes = F.concat_ws("", F.col("members.ids").cast("array<string>")).cast(
            "binary"
        )
        return grouped.select(
            "sequence_id",
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
            "length",
            F.concat(token_bytes, padding).alias("ids"),
        )


def _split_into_pieces(
    encoder: DocumentEncoder, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets, token_ids in encoder(batches):
        doc_lengths = np.diff(offsets)
        piece_counts = (doc_lengths + capacity - 1) // capacity
        doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        bounds = np.append(offsets[doc_idx] + starts, offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "tag": batch["tag"].take(doc_idx),
                "start": starts,
                "length": np.diff(bounds),
                "doc_tokens": doc_lengths[doc_idx],
                "ids": serialize_token_ids(bounds, token_ids),
            }
        )


def _plan_rank_ranges(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the packing plan as ranges of piece ranks.

    Each range fills consecutive sequences starting at ``sequence``, with ``abreast`` pieces each.
    """
    sizes = sorted(histogram)
    next_rank = dict(
        zip(sizes, accumulate((histogram[size] for size in sizes), initial=1))
    )
    rows, sequence_id = [], 0
    for pattern, num_bins in solve_cutting_stock(histogram, capacity):
        for units, pieces_per_bin in pattern.items():
            first_rank, next_rank[units] = (
                next_rank[units],
                next_rank[units] + pieces_per_bin * num_bins,
            )
            rows.append(
                dict(
                    zip(
                        _PLACEMENT_SCHEMA.names,
                        (
                            units,
                            first_rank,
                            next_rank[units],
                            pieces_per_bin,
                            sequence_id,
                        ),
                    )
                )
            )
        sequence_id += num_bins
    return pa.Table.from_pylist(rows, _PLACEMENT_SCHEMA)


@releasing_shuffles
def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, unit: int = 16
) -> PackingResult:
    """Pack each document's token ids, then ``end_id``, into sequences of up to ``capacity`` tokens.

    The plan rounds lengths up to a multiple of ``unit``: a smaller unit reduces padding but takes
    longer to solve. Every row is packed, including duplicates and rows with a null id. Pieces of
    equal size are ranked by document id. Null or empty text is encoded as just ``end_id``, and
    empty input produces no pieces.
    """
    if capacity % unit:
        raise ValueError("capacity must be a multiple of unit")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), *key_columns(), body())
    split_batches = partial(
        _split_into_pieces, DocumentEncoder(spark, tokenizer, end_id), capacity
    )
    raw_pieces = texts.mapInArrow(split_batches, _PIECE_SCHEMA)
    pieces = materialize(
        raw_pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces"
    )

    piece_sizes = pieces.drop("ids").withColumn("units", F.ceil(F.col("length") / unit))
    # The histogram has at most capacity / unit rows, and the plan at most the square of that.
    histogram = dict(piece_sizes.groupBy("units").count().collect())
    plan = spark.createDataFrame(_plan_rank_ranges(histogram, capacity // unit))
    ranked = with_row_number(
        piece_sizes, ["units", "doc_id", "tag", "start", "piece"], "rank"
    )
    assigned = (
        ranked.join(F.broadcast(plan), "units")
        .filter((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("stop")))
        .withColumn("sequence_id", F.expr("sequence + (rank - first) div abreast"))
    )
    end_offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("rank"))
    placements = assigned.select(
        "piece", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
    return PackingResult(pieces.drop("tag"), placements, capacity)
