"""Batched greedy beam search over a nearest-neighbour graph.

Each query maintains a *beam* of the nearest nodes found so far. Each hop fetches the links of newly
added beam nodes from the index blocks, then has the blocks score the linked nodes. A block returns
only candidates no farther than the beam's farthest node. A query converges when a hop adds no new
nodes. All requests and replies are shuffled, so neither the index nor the queries have to fit on one
machine. Queries are batched into bounded-size *cohorts*, each sending one request per block.

For a fixed beam width, recall drops as the index grows. Each search therefore measures its recall
and widens the beam until it meets the target.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
    run_start_mask,
)
from martloom.llm.corpus import releasing_shuffles
from martloom.llm.neighbour_graph import (
    NeighbourGraph,
    choose_block_count,
    vectors_to_matrix,
    pad_vectors,
    select_valid_vectors,
)
from martloom.llm.recall import measure_recall
from martloom.operators.combine import union_all
from martloom.operators.skew import lookup_join, skewed_join
from martloom.scratch import materialize, materialize_and_measure
from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

HOPS_PER_CHECKPOINT = 2
# Total beam nodes per cohort. A task holds the links of this many nodes in memory.
NODES_PER_COHORT = 2**15

_COMPONENTS_PER_BLOCK = 2**20
_COMPONENTS_PER_BATCH = 2**15
_SMALL_INDEX_SIZE = 2**15
_SMALL_INDEX_BEAM_WIDTH = 96

# Message kinds: index block, cohort state, request to a block, block reply, final cohort state.
_INDEX, _STATE, _REQUEST, _REPLY, _FINISHED = range(5)
_MESSAGE_SCHEMA = "cohort bigint, block bigint, kind bigint, content binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["cohort", "block", "kind"], pa.int64()) | {"content": pa.binary()}
)


def _encode_message(
    cohort: int | None, block: int, kind: int, **arrays: np.ndarray
) -> dict:
    """Serialize a message, downcasting non-negative integer arrays to the smallest dtype that fits."""
    for name, values in arrays.items():
        if values.dtype.kind == "i" and values.min(initial=0) >= 0:
            arrays[name] = values.astype(np.min_scalar_type(values.max(initial=0)))
    return {
        "cohort": cohort,
        "block": block,
        "kind": kind,
        "content": pickle.dumps(arrays),
    }


def _decode_message(message: dict) -> dict[str, np.ndarray]:
    return {
        name: values.astype(np.int64) if values.dtype.kind == "u" else values
        for name, values in pickle.loads(message["content"]).items()
    }


def _iter_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(len(batch)):
            yield from batch.slice(row, 1).to_pylist()


def _split_by_query(name: str, *payloads: dict) -> list[np.ndarray]:
    """Regroup the payloads' ``name`` arrays by query, using the per-query lengths in ``counts``."""
    counts = np.stack([payload["counts"] for payload in payloads])
    starts = lengths_to_offsets(counts.ravel())[:-1].reshape(counts.shape)
    values = np.concatenate([payload[name] for payload in payloads])
    return np.split(
        values[concat_ranges(starts.T.ravel(), counts.T.ravel())],
        counts.sum(0).cumsum()[:-1],
    )


def _score_candidates(block: dict, request: dict) -> dict:
    """Return the requested nodes within their query's bound, with their squared distances."""
    counts, rows = request["counts"], request["rows"]
    active_queries = np.flatnonzero(counts)
    query_indices = np.repeat(np.arange(len(active_queries)), counts[active_queries])
    distances = np.empty(len(rows))
    batch_size = math.ceil(_COMPONENTS_PER_BATCH / block["vectors"].shape[1])
    for start in range(0, len(rows), batch_size):
        batch_slice = slice(start, start + batch_size)
        differences = block["vectors"].take(rows[batch_slice], axis=0)
        differences -= request["vectors"].take(query_indices[batch_slice], axis=0)
        distances[batch_slice] = np.square(differences, out=differences).sum(axis=1)
    within_bound = distances <= request["bounds"][query_indices]
    return {
        "counts": np.bincount(
            active_queries[query_indices[within_bound]], minlength=len(counts)
        ),
        "nodes": block["nodes"][rows[within_bound]],
        "distances": distances[within_bound],
    }


def _lookup_links(block: dict, request: dict) -> dict:
    """Return the concatenated adjacency lists of the requested nodes."""
    degrees = block["degrees"][request["rows"]]
    return {
        "counts": np.diff(
            lengths_to_offsets(degrees)[lengths_to_offsets(request["counts"])]
        ),
        "links": block["links"][
            concat_ranges(block["starts"][request["rows"]], degrees)
        ],
    }


def _serve_requests(
    answer: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reply to each request and pass states through. Input must be sorted by block and kind."""
    for message in _iter_messages(batches):
        if message["kind"] == _INDEX:
            block = _decode_message(message)
            continue
        if message["kind"] == _REQUEST:
            reply = answer(block, _decode_message(message))
            message = _encode_message(
                message["cohort"], message["block"], _REPLY, **reply
            )
        yield pa.RecordBatch.from_pylist([message], _MESSAGE_ARROW_SCHEMA)


def _advance_cohorts(
    move: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each cohort's next state and requests. Input must be sorted by cohort and kind."""
    for cohort, (*messages,) in groupby(_iter_messages(batches), itemgetter("cohort")):
        for message in (
            messages
            if messages[0]["kind"] == _FINISHED
            else move(cohort, *map(_decode_message, messages))
        ):
            yield pa.RecordBatch.from_pylist([message], _MESSAGE_ARROW_SCHEMA)


def _extract_final_beams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for state in map(_decode_message, _iter_messages(batches)):
        queries = np.repeat(state["queries"], state["counts"])
        yield pa.record_batch({"query": queries, "node": state["nodes"]})


@dataclass(frozen=True)
class _BeamSearch:
    """Beam search steps that run on the executors."""

    size: int
    dimension: int
    blocks: int
    beam: int

    def pack(self, block: pa.Table) -> pa.Table:
        """Serialize a block's vectors or links as one message. Node ``n`` is row ``n // blocks``."""
        block = block.sort_by("node")
        nodes = block["node"].to_numpy()
        if "vector" in block.column_names:
            arrays = {
                "nodes": nodes,
                "vectors": vectors_to_matrix(block["vector"], self.dimension),
            }
        else:
            degrees, links = flatten_list_array(block["links"])
            arrays = {
                "starts": lengths_to_offsets(degrees),
                "degrees": degrees,
                "links": links,
            }
        message = _encode_message(None, int(nodes[0]) % self.blocks, _INDEX, **arrays)
        return pa.Table.from_pylist([message], _MESSAGE_ARROW_SCHEMA)

    def _ask(
        self, cohort: int, state: dict, requested_nodes: list, *state_keys: str
    ) -> Iterator[dict]:
        """Yield the cohort state, then a request to each block holding any ``requested_nodes``."""
        rows, blocks = np.divmod(np.concatenate(requested_nodes), self.blocks)
        yield _encode_message(
            cohort, cohort % self.blocks, _STATE if len(rows) else _FINISHED, **state
        )
        query_indices = np.repeat(
            np.arange(len(requested_nodes)), list(map(len, requested_nodes))
        )
        order = np.argsort(
            blocks.astype(np.min_scalar_type(self.blocks)), kind="stable"
        )
        for start, stop in pairwise(find_run_bounds(blocks[order])):
            indices = order[start:stop]
            counts = np.bincount(query_indices[indices], minlength=len(requested_nodes))
            request = {name: state[name][counts > 0] for name in state_keys}
            request |= {"counts": counts, "rows": rows[indices]}
            yield _encode_message(cohort, int(blocks[indices[0]]), _REQUEST, **request)

    def start(self, asking: pa.Table) -> pa.Table:
        """Seed each query with ``beam`` pseudo-random entry points, plus its own node if indexed."""
        rows = asking.sort_by("query").to_pylist()
        entry_points = []
        offsets = np.arange(self.beam) * self.size // self.beam
        for row in rows:
            exact_match = [] if row["node"] is None else [row["node"]]
            entry_points.append(
                np.unique(
                    [*((offsets + row["query"] % self.size) % self.size), *exact_match]
                )
            )
        state = {
            "queries": np.array([row["query"] for row in rows]),
            "vectors": np.array(
                [row["vector"][: self.dimension] for row in rows], np.float64
            ),
            "bounds": np.full(len(rows), np.inf),
            "counts": np.zeros(len(rows), np.int64),
            "nodes": np.zeros(0, np.int64),
            "distances": np.zeros(0),
        }
        messages = self._ask(
            rows[0]["cohort"], state, entry_points, "vectors", "bounds"
        )
        return pa.Table.from_pylist(list(messages), _MESSAGE_ARROW_SCHEMA)

    def admit(self, cohort: int, state: dict, *score_replies: dict) -> Iterator[dict]:
        """Keep the nearest candidates in each beam and request the links of newly added nodes."""
        candidates = (
            _split_by_query(name, state, *score_replies)
            for name in ("nodes", "distances")
        )
        beams, bounds = [], []
        for previous_size, nodes, distances in zip(
            state["counts"], *candidates, strict=True
        ):
            last_index = self.beam - 1
            bounds.append(
                np.partition(distances, last_index)[last_index]
                if last_index < len(nodes)
                else np.inf
            )
            within_bound = np.flatnonzero(distances <= bounds[-1])
            beam = within_bound[
                np.lexsort([nodes[within_bound], distances[within_bound]])[: self.beam]
            ]
            beams.append(
                (nodes[beam], distances[beam], nodes[beam[beam >= previous_size]])
            )
        nodes, distances, new_nodes = zip(*beams, strict=True)
        state |= {
            "bounds": np.array(bounds),
            "counts": np.array(list(map(len, nodes))),
            "nodes": np.concatenate(nodes),
            "distances": np.concatenate(distances),
        }
        return self._ask(cohort, state, new_nodes)

    def explore(self, cohort: int, state: dict, *link_replies: dict) -> Iterator[dict]:
        """Request scores for neighbours that are not already in the beam.

        No visited set is needed: bounds never increase, so a rejected node is always rejected again.
        """
        neighbours = map(np.sort, _split_by_query("links", *link_replies))
        beams = _split_by_query("nodes", state)
        candidates = [
            np.setdiff1d(links[run_start_mask(links)], beam, assume_unique=True)
            for links, beam in zip(neighbours, beams, strict=True)
        ]
        return self._ask(cohort, state, candidates, "vectors", "bounds")


def _exchange_messages(
    messages: DataFrame, index: DataFrame, answer: Callable, move: Callable
) -> DataFrame:
    """Serve requests one block at a time with ``answer``, then advance each cohort with ``move``."""
    by_block = (
        index.union(messages).repartition("block").sortWithinPartitions("block", "kind")
    )
    replies = by_block.mapInArrow(partial(_serve_requests, answer), _MESSAGE_SCHEMA)
    by_cohort = replies.repartition("cohort").sortWithinPartitions("cohort", "kind")
    return by_cohort.mapInArrow(partial(_advance_cohorts, move), _MESSAGE_SCHEMA)


def _run_beam_search(asking: DataFrame, graph: NeighbourGraph, beam: int) -> DataFrame:
    """Search until convergence and return the final beams as ``(query, node)`` rows."""
    spark = asking.sparkSession
    num_blocks = choose_block_count(
        spark, graph.size * graph.dimension, _COMPONENTS_PER_BLOCK
    )
    num_cohorts = choose_block_count(
        spark, asking.count() * (beam + graph.dimension), NODES_PER_COHORT
    )
    search = _BeamSearch(graph.size, graph.dimension, num_blocks, beam)

    def pack_blocks(column: str) -> DataFrame:
        by_block = graph.nodes.select("node", column).groupBy(
            F.col("node") % num_blocks
        )
        return materialize(
            by_block.applyInArrow(lambda table: search.pack(table), _MESSAGE_SCHEMA),
            "blocks",
        )

    vector_blocks = pack_blocks("vector")
    link_blocks = pack_blocks("links")
    messages = (
        lookup_join(asking, graph.nodes.select("vector", "node"), "vector", "left")
        .withColumn("cohort", F.pmod(F.xxhash64("query"), F.lit(num_cohorts)))
        .groupBy("cohort")
        .applyInArrow(lambda table: search.start(table), _MESSAGE_SCHEMA)
    )
    is_finished = F.col("kind") == _FINISHED
    final_states = []
    while True:
        for _ in range(HOPS_PER_CHECKPOINT):
            messages = _exchange_messages(
                messages, vector_blocks, _score_candidates, search.admit
            )
            messages = _exchange_messages(
                messages, link_blocks, _lookup_links, search.explore
            )
        messages, metrics = materialize_and_measure(
            messages, "search", open=F.count_if(~is_finished)
        )
        final_states.append(messages.filter(is_finished))
        if not metrics["open"]:
            beams = union_all(final_states).mapInArrow(
                _extract_final_beams, "query bigint, node bigint"
            )
            return materialize(beams, "beams")
        messages = messages.filter(~is_finished)


def _select_top_k(
    beams: DataFrame, asking: DataFrame, graph: NeighbourGraph, k: int
) -> DataFrame:
    """Return each query's ``k`` nearest rows among the members of its beam nodes."""
    query_vector, node_vector = (
        F.col(name).cast("array<double>") for name in ("asked", "vector")
    )
    differences = F.zip_with(
        query_vector, node_vector, lambda x, y: F.zeroifnull(x) - F.zeroifnull(y)
    )
    score = F.sqrt(F.aggregate(differences, F.lit(0.0), lambda acc, d: acc + d * d))
    scored = (
        lookup_join(beams, graph.nodes.select("node", "vector"), "node")
        .join(asking.withColumnRenamed("vector", "asked"), "query")
        .select("query", "node", score.alias("score"))
    )
    # Among rows with identical vectors, only those with the smallest ids can reach the top k.
    member_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    top_members = graph.members.withColumn("place", member_rank).filter(
        F.col("place") <= k + 1
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        skewed_join(materialize(scored, "scored"), top_members, "node")
        .filter(F.col("vec_id") != F.col("query"))
        .groupBy(F.col("query").alias("query_id"), "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _estimate_beam_width(size: int) -> int:
    """Estimate the beam width needed for unclustered vectors, to reduce search retries."""
    return math.ceil(_SMALL_INDEX_BEAM_WIDTH * max(size / _SMALL_INDEX_SIZE, 1) ** 0.75)


@releasing_shuffles
def search_graph(
    queries: DataFrame,
    graph: NeighbourGraph,
    k: int = 10,
    beam: int | None = None,
    min_recall: float = 0.95,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each ``(vec_id, embedding)`` in ``queries``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision Euclidean
    distance between the input vectors. Ties go to the smaller id, and a query's own id is excluded.

    The initial width is ``beam``, which by default scales with the index size. The search is retried
    with double the width until recall on a sample of queries, measured against brute-force search,
    reaches ``min_recall``, or until the beam covers the whole index and the result is exact. The
    default targets an overall recall of 0.9, with a margin for sampling error.

    Queries that are not valid for indexing are dropped. If an id has several vectors, a query uses
    the smallest and a candidate is scored by its nearest. Empty queries or an empty index produce
    an empty result.
    """
    valid_queries = select_valid_vectors(queries).filter(F.lit(graph.size > 0))
    unique_queries = valid_queries.groupBy(F.col("vec_id").alias("query")).agg(
        F.min("vector").alias("vector")
    )
    padded_queries = materialize(
        pad_vectors(unique_queries, graph.dimension), "queries"
    )
    embedding = F.col("vector").alias("embedding")
    query_embeddings = padded_queries.select(F.col("query").alias("vec_id"), embedding)
    index_embeddings = materialize(
        lookup_join(graph.members, graph.nodes.select("node", embedding), "node")
    )
    beam = max(beam or _estimate_beam_width(graph.size), k + 1)
    while True:
        top_k = materialize(
            _select_top_k(
                _run_beam_search(padded_queries, graph, beam), padded_queries, graph, k
            ),
            "nearest",
        )
        if beam >= graph.size:
            return top_k
        recall = measure_recall(top_k, query_embeddings, index_embeddings, k)
        if recall is None or recall >= min_recall:
            return top_k
        beam = min(2 * beam, graph.size)
