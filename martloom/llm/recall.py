"""Measure nearest-neighbour search recall against brute-force ground truth over all rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.llm.neighbour_graph import (
    vectors_to_matrix,
    pad_vectors,
    select_valid_vectors,
)
from martloom.operators.ranking import top_per_group
from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


def measure_recall(
    results: DataFrame,
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 10,
    sample_size: int = 200,
) -> float | None:
    """Return recall@k of ``results`` over ``embeddings``, or None if there are no true neighbours.

    At most ``sample_size`` of the ``queries`` are sampled by hash, which bounds the broadcast size.
    At a fixed beam width, recall drops as the index grows; a wider beam restores it.
    """
    valid_embeddings = select_valid_vectors(embeddings)
    valid_queries = select_valid_vectors(queries)
    dimension = (
        valid_embeddings.union(valid_queries).agg(F.max(F.size("vector"))).first()[0]
        or 1
    )
    sample = (
        pad_vectors(valid_queries, dimension)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
    )
    query_vectors = zip(
        sample["vec_id"].to_pylist(),
        vectors_to_matrix(sample["vector"], dimension),
        strict=True,
    )
    broadcast_queries = results.sparkSession.sparkContext.broadcast(dict(query_vectors))

    def find_batch_neighbours(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = vectors_to_matrix(batch["vector"], dimension)
            for query_id, query_vector in broadcast_queries.value.items():
                distances = np.square(vectors - query_vector).sum(axis=1)
                order = np.lexsort([ids, distances])
                top_k = order[ids[order] != query_id][:k]
                columns = [np.full(len(top_k), query_id), ids[top_k], distances[top_k]]
                yield pa.record_batch(columns, ["query_id", "vec_id", "distance"])

    schema = "query_id bigint, vec_id bigint, distance double"
    join_keys = ["query_id", "vec_id"]
    candidates = pad_vectors(valid_embeddings, dimension).mapInArrow(
        find_batch_neighbours, schema
    )
    ground_truth = top_per_group(candidates, ["query_id"], ["distance", "vec_id"], k)
    hits = ground_truth.join(
        results.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(F.avg(F.zeroifnull("hit"))).first()[0]
