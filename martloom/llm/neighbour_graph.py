"""Nearest-neighbour graph index built with NN-descent (Dong, Charikar and Li, 2011).

Every node starts with random neighbours. Each iteration joins the forward and reverse edges to the
vectors, which co-locates each node's neighbourhood in one task. Its members, which are two-hop
neighbours of each other, are compared pairwise, and every node keeps its nearest candidates.
Nodes are hash-partitioned into blocks of bounded size. A vector is sent only once to each block
that needs it, so at most once per edge. Edges, vectors and candidates are shuffled between blocks
as binary payloads, and each block is stored as a single payload between iterations.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.llm.arrays import (
    combine_hashes,
    flatten_list_array,
    iter_chunk_bounds,
    concat_ranges,
    find_run_bounds,
    run_start_mask,
    to_list_array,
)
from martloom.llm.corpus import releasing_shuffles
from martloom.llm.parcels import (
    PAYLOAD_SCHEMA,
    ModuloPartitioner,
    route_to_buckets,
    deliver,
    pack_records,
    map_to_payloads,
)
from martloom.operators.ordered import with_row_number
from martloom.operators.skew import lookup_join
from martloom.scratch import materialize, materialize_and_measure
from martloom.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

# Vector components per block, counting only its own nodes. A task also holds their neighbours'.
COMPONENTS_PER_BLOCK = 2**17

_BLOCKS_PER_CORE = 8
_CANDIDATES_PER_NEIGHBOURHOOD = 6
_PAIRS_PER_BATCH = 2**19
_LONG_RANGE_LINKS = 2
_MEMBERSHIP_SCHEMA = pa.schema({"node": pa.int64(), "ticket": pa.int64()})
_CANDIDATE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "offered": pa.list_(pa.int64()),
        "distances": pa.list_(pa.float32()),
    }
)
_ADJACENCY_SCHEMA = (
    "neighbours array<bigint>, distances array<float>, fresh array<boolean>"
)
_ADJACENCY_ITEM_TYPES = {
    "neighbours": pa.int64(),
    "distances": pa.float32(),
    "fresh": pa.bool_(),
}


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index whose ``nodes`` has one ``(node, vector, links)`` row per distinct vector.

    Node ids start at 0. ``members`` holds the ``(vec_id, node)`` mapping for every indexed row.
    """

    nodes: DataFrame
    members: DataFrame
    size: int
    dimension: int

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.members.write.parquet(f"{path}/members")
        self.nodes.write.parquet(f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved index from a directory."""
        nodes, members = (
            spark.read.parquet(f"{path}/{name}") for name in ("nodes", "members")
        )
        num_nodes, dimension = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
        return cls(nodes, members, num_nodes, dimension or 1)


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``(vec_id, vector)`` from rows with an id and a finite, non-zero ``embedding``."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")
    )


def pad_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Zero-pad each ``vector`` to ``dimension`` components."""
    zero = F.lit(0).cast(vectors.schema["vector"].dataType.elementType)
    padding = F.array_repeat(zero, dimension - F.size("vector"))
    return vectors.withColumn("vector", F.concat("vector", padding))


def choose_block_count(spark: SparkSession, total_size: int, capacity: int) -> int:
    """Choose a block count that bounds the block size and keeps all cores busy.

    Blocks exchange data with one another, so a higher count would only produce more, smaller
    messages.
    """
    min_blocks = min(
        get_shuffle_partitions(spark),
        _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return max(min_blocks, math.ceil(total_size / capacity))


def vectors_to_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert a vector column to a float64 matrix with one row per vector."""
    return flatten_list_array(vectors)[1].astype(np.float64).reshape(-1, dimension)


def _top_k_indices(
    src: np.ndarray, dst: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` shortest distinct edges per source, by source and distance.

    Source ids must be small integers. Duplicate edges keep their first occurrence.
    """
    if not len(src):
        return np.zeros(0, np.int64)
    edge_keys = src * (dst.max() + 1) + dst
    order = np.argsort(edge_keys)
    unique_idx = np.minimum.reduceat(
        order, np.flatnonzero(run_start_mask(edge_keys[order]))
    )
    # Non-negative floats sort in the same order as their bit patterns.
    unique_idx = unique_idx[
        np.argsort(src[unique_idx] << 32 | distances[unique_idx].view(np.uint32))
    ]
    bounds = find_run_bounds(src[unique_idx])
    return unique_idx[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]


def _compare_neighbourhoods(
    vectors: np.ndarray,
    distance_bounds: np.ndarray,
    members: np.ndarray,
    is_new: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each member's nearest candidates below its distance bound in equal-sized neighbourhoods.

    A pair is considered only if at least one member is new to the neighbourhood; the other pairs
    have already been compared.
    """
    points = (vectors[members] - vectors[members[:, :1]]).astype(np.float32)
    squared_norms = np.einsum("psd,psd->ps", points, points)
    distances = (
        points @ np.ascontiguousarray(points.transpose(0, 2, 1)) * np.float32(-2)
    )
    distances += squared_norms[:, :, None]
    distances += squared_norms[:, None, :]
    is_new_pair = (is_new[:, :, None] | is_new[:, None, :]) & ~np.eye(
        members.shape[1], dtype=bool
    )
    distances = np.where(is_new_pair, distances, np.float32(np.inf))
    kth = min(_CANDIDATES_PER_NEIGHBOURHOOD, members.shape[1]) - 1
    thresholds = np.minimum(
        np.partition(distances, kth)[:, :, kth],
        np.nextafter(distance_bounds[members], 0),
    )
    candidates = np.flatnonzero(distances <= thresholds[:, :, None])
    group, src, dst = np.unravel_index(candidates, distances.shape)
    return (
        members[group, src],
        members[group, dst],
        np.abs(distances.ravel()[candidates]),
    )


def _init_random_edges(
    block: pa.Table, degree: int, num_nodes: int, seed: int
) -> pa.Table:
    """Generate a block's initial random edges, with no self-loops unless the graph has one node."""
    nodes = np.repeat(block["node"].to_numpy(), degree)
    hashes = combine_hashes(
        np.full_like(nodes, seed), nodes, np.arange(len(nodes)) % degree
    )
    neighbours = (
        nodes + 1 + (hashes % max(num_nodes - 1, 1)).astype(np.int64)
    ) % num_nodes
    return pa.table(
        {"node": nodes, "neighbour": neighbours, "fresh": np.ones(len(nodes), bool)}
    )


def _get_block_edges(block: pa.Table) -> pa.Table:
    """Flatten a block's adjacency lists into an edge list."""
    counts, neighbours = flatten_list_array(block["neighbours"])
    nodes = np.repeat(block["node"].to_numpy(), counts)
    is_new = flatten_list_array(block["fresh"])[1]
    return pa.table({"node": nodes, "neighbour": neighbours, "fresh": is_new})


def _sample_edges(edges: pa.Table, max_edges: int, *seeds: int) -> pa.Table:
    """Sample up to ``max_edges`` edges per neighbour. Pre-sampling subsets gives the same result."""
    nodes = edges["node"].to_numpy()
    neighbours = edges["neighbour"].to_numpy()
    order = np.argsort(
        combine_hashes(
            *(np.full_like(nodes, seed) for seed in seeds), nodes, neighbours
        )
    )
    order = order[np.argsort(neighbours[order] * len(order) + np.arange(len(order)))]
    bounds = find_run_bounds(neighbours[order])
    return edges.take(
        order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), max_edges))]
    )


def _encode_memberships(edges: pa.Table) -> pa.Table:
    """Encode each endpoint's membership in the other endpoint's neighbourhood.

    The ``ticket`` column is twice the other endpoint's id, plus 1 if the edge is new.
    """
    endpoints = np.stack([edges[name].to_numpy() for name in ("node", "neighbour")])
    codes = 2 * endpoints[::-1] + edges["fresh"].to_numpy()
    return pa.table({"node": endpoints.ravel(), "ticket": codes.ravel()})


def _replicate_to_blocks(
    num_blocks: int, dimension: int, block: pa.Table, memberships: pa.Table
) -> pa.Table:
    """Emit each node once per ``block`` in which it has memberships, with their encoded values."""
    nodes = block["node"].to_numpy()
    local_idx = np.concatenate([memberships["node"].to_numpy(), nodes]) // num_blocks
    codes = np.concatenate([memberships["ticket"].to_numpy(), 2 * nodes])
    replica_keys = (codes >> 1) % num_blocks * len(nodes) + local_idx
    order = np.argsort(replica_keys * (codes.max() + 1) + codes)
    bounds = find_run_bounds(replica_keys[order])
    target_blocks, rows = np.divmod(replica_keys[order[bounds[:-1]]], len(nodes))
    # Arrow copies fixed-size lists much faster.
    vectors = block["vector"].cast(pa.list_(block["vector"].type.value_type, dimension))
    columns = {name: block[name].take(rows) for name in ("node", "bound")}
    columns["vector"] = vectors.take(rows)
    return pa.table(
        columns
        | {"block": target_blocks, "tickets": to_list_array(bounds, codes[order])}
    )


def _with_distance_bounds(block: pa.Table, degree: int) -> pa.Table:
    """Add the upper ``bound`` on candidate distance: infinite until a node's neighbour list is full."""
    counts, distances = flatten_list_array(block["distances"])
    distance_bounds = np.full(len(block), np.inf, np.float32)
    is_full = counts == degree
    distance_bounds[is_full] = distances[np.cumsum(counts)[is_full] - 1]
    return block.append_column("bound", pa.array(distance_bounds))


def _local_join(
    degree: int, dimension: int, scale: float, replicas: pa.Table
) -> pa.Table:
    """Compare members within each of a block's neighbourhoods and keep the top candidates per node."""
    replicas = replicas.sort_by("node")
    nodes = replicas["node"].to_numpy()
    distance_bounds = replicas["bound"].to_numpy()
    vectors = vectors_to_matrix(replicas["vector"], dimension) / scale
    counts, codes = flatten_list_array(replicas["tickets"])
    members = np.repeat(np.arange(len(nodes)), counts)
    order = np.argsort((codes >> 1) * (2 * len(nodes)) + 2 * members + (codes & 1))
    order = order[run_start_mask(codes[order] >> 1, members[order])]
    members, codes = members[order], codes[order]
    is_new = codes & 1 == 1
    starts = find_run_bounds(codes >> 1)

    candidates, sizes = [], np.diff(starts)
    for size in np.unique(sizes):
        indices = starts[:-1][sizes == size, None] + np.arange(size)
        for start, stop in iter_chunk_bounds(
            np.full(len(indices), size * size), _PAIRS_PER_BATCH
        ):
            batch = indices[start:stop]
            candidates.append(
                _compare_neighbourhoods(
                    vectors, distance_bounds, members[batch], is_new[batch]
                )
            )
    src, dst, distances = map(np.concatenate, zip(*candidates, strict=True))
    top_k = _top_k_indices(src, dst, distances, degree)
    offsets = find_run_bounds(src[top_k])
    return pa.table(
        {
            "node": nodes[src[top_k][offsets[:-1]]],
            "offered": to_list_array(offsets, nodes[dst[top_k]]),
            "distances": to_list_array(offsets, distances[top_k]),
        }
    )


def _update_neighbours(degree: int, block: pa.Table, candidates: pa.Table) -> pa.Table:
    """Merge candidates into each node's neighbour list, keeping the ``degree`` nearest."""
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    neighbour_counts, neighbours = flatten_list_array(block["neighbours"])
    candidate_counts, candidate_ids = flatten_list_array(candidates["offered"])
    local_idx = np.searchsorted(nodes, candidates["node"].to_numpy())
    src = np.concatenate(
        [
            np.repeat(np.arange(len(nodes)), neighbour_counts),
            np.repeat(local_idx, candidate_counts),
        ]
    )
    dst = np.concatenate([neighbours, candidate_ids])
    distances = np.concatenate(
        [flatten_list_array(table["distances"])[1] for table in (block, candidates)]
    )
    # Rounding differs between blocks. Keep the smallest distance among duplicate candidates so
    # that the result does not depend on their order.
    order = np.argsort(np.where(np.arange(len(dst)) < len(neighbours), -1, distances))
    top_k = order[_top_k_indices(src[order], dst[order], distances[order], degree)]
    offsets = np.searchsorted(src[top_k], np.arange(len(nodes) + 1))
    return pa.table(
        {
            "node": nodes,
            "vector": block["vector"],
            "neighbours": to_list_array(offsets, dst[top_k]),
            "distances": to_list_array(offsets, distances[top_k]),
            "fresh": to_list_array(offsets, top_k >= len(neighbours)),
        }
    )


def _sample_other_nodes(count: int, num_nodes: int, seed: int) -> Column:
    def sample_node(index: Column) -> Column:
        offset = F.pmod(
            F.xxhash64(F.lit(seed), "node", index), F.lit(max(num_nodes - 1, 1))
        )
        return (F.col("node") + 1 + offset) % max(num_nodes, 1)

    return F.transform(F.sequence(F.lit(1), F.lit(count)), sample_node)


def _limit_edges_per_neighbour(
    edges: DataFrame, max_edges: int, *order_by: Column | str
) -> DataFrame:
    """Keep the first ``max_edges`` edges per neighbour.

    Spark also applies this limit before the shuffle, which avoids skew from hub nodes.
    """
    row_number = F.row_number().over(Window.partitionBy("neighbour").orderBy(*order_by))
    return (
        edges.withColumn("place", row_number)
        .filter(F.col("place") <= max_edges)
        .drop("place")
    )


def _explode_edges(graph: DataFrame, attribute_col: str) -> DataFrame:
    return graph.select(
        "node",
        F.inline(F.arrays_zip("neighbours", attribute_col)).alias(
            "neighbour", attribute_col
        ),
    )


@dataclass(frozen=True)
class _NNDescent:
    """Runs NN-descent iterations on a graph stored as one payload per block, sorted by node."""

    size: int
    dimension: int
    blocks: int
    degree: int
    scale: float
    seed: int

    def _by(self, column: str) -> ModuloPartitioner:
        return ModuloPartitioner(column, self.blocks)

    def _opened(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for payload in batch["parcel"]:
                yield self._by("node").combine([payload.as_py()])

    def _at_home(
        self,
        graph: DataFrame,
        messages: DataFrame,
        message_schema: pa.Schema,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the messages sent to its nodes and apply ``func`` to the pair."""
        by_node = self._by("node")

        def process_block(block: pa.Table, block_messages: pa.Table) -> pa.Table:
            payloads = block_messages["parcel"].to_pylist()
            records = (
                by_node.combine(payloads) if payloads else message_schema.empty_table()
            )
            return func(by_node.combine(block["parcel"].to_pylist()), records)

        cogrouped = graph.groupBy("slot").cogroup(
            route_to_buckets(messages, by_node).groupBy("slot")
        )
        return cogrouped.applyInArrow(process_block, schema)

    def _stored(self, block: pa.Table, **counts: int) -> pa.Table:
        ((slot, payload),) = self._by("node").pack(block, 1)
        return pa.Table.from_pylist([{"slot": slot, "parcel": payload} | counts])

    def start(self, nodes: DataFrame) -> DataFrame:
        """Initialise a graph with no edges from ``(node, vector)`` rows."""

        def init_block(block: pa.Table) -> pa.Table:
            for name, item_type in _ADJACENCY_ITEM_TYPES.items():
                block = block.append_column(
                    name, pa.nulls(len(block), pa.list_(item_type))
                )
            return self._stored(block.sort_by("node"))

        return nodes.groupBy(F.col("node") % self.blocks).applyInArrow(
            init_block, PAYLOAD_SCHEMA
        )

    def descend(self, graph: DataFrame, step: int) -> DataFrame:
        """Run one iteration and return the graph, with per-block edge update counts in ``renewed``."""
        by_node, by_neighbour, by_block = map(self._by, ("node", "neighbour", "block"))

        # Resample a hub node's inbound edges in every iteration. Sampling also runs map-side, so
        # that no single task receives all of those edges.
        def downsample(edges: pa.Table) -> pa.Table:
            return (
                _sample_edges(edges, 2 * self.degree, self.seed, step)
                if step
                else edges
            )

        def get_edges(block: pa.Table) -> pa.Table:
            if step:
                return downsample(_get_block_edges(block))
            return _init_random_edges(block, self.degree, self.size, self.seed)

        def emit_memberships(edges: pa.Table) -> pa.Table:
            return pack_records(by_node, _encode_memberships(downsample(edges)))

        def replicate_nodes(block: pa.Table, memberships: pa.Table) -> pa.Table:
            block = _with_distance_bounds(block, self.degree)
            return pack_records(
                by_block,
                _replicate_to_blocks(self.blocks, self.dimension, block, memberships),
            )

        def local_join(replicas: pa.Table) -> pa.Table:
            return pack_records(
                by_node, _local_join(self.degree, self.dimension, self.scale, replicas)
            )

        def merge_candidates(block: pa.Table, candidates: pa.Table) -> pa.Table:
            block = _update_neighbours(self.degree, block, candidates)
            return self._stored(
                block, renewed=int(flatten_list_array(block["fresh"])[1].sum())
            )

        graph = graph.select("slot", "parcel")
        edges = map_to_payloads(
            graph, lambda batches: map(get_edges, self._opened(batches)), by_neighbour
        )
        memberships = deliver(edges, by_neighbour, emit_memberships, PAYLOAD_SCHEMA)
        replicas = self._at_home(
            graph, memberships, _MEMBERSHIP_SCHEMA, replicate_nodes, PAYLOAD_SCHEMA
        )
        candidates = deliver(replicas, by_block, local_join, PAYLOAD_SCHEMA)
        return self._at_home(
            graph,
            candidates,
            _CANDIDATE_SCHEMA,
            merge_candidates,
            f"{PAYLOAD_SCHEMA}, renewed bigint",
        )

    def rows(self, graph: DataFrame, vector_type: str) -> DataFrame:
        """Deserialize the graph into one row per node."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in self._opened(batches):
                yield from block.to_batches()

        return graph.mapInArrow(
            unpack, f"node bigint, vector {vector_type}, {_ADJACENCY_SCHEMA}"
        )


def _with_links(graph: DataFrame, degree: int, num_nodes: int, seed: int) -> DataFrame:
    """Build search ``links`` from forward and reverse edges, plus random links to bridge clusters."""
    inbound = _limit_edges_per_neighbour(
        _explode_edges(graph, "distances"), 2 * degree, "distances", "node"
    )
    reverse = inbound.groupBy(F.col("neighbour").alias("node")).agg(
        F.collect_list("node").alias("reverse")
    )
    links = F.concat(
        "neighbours",
        F.coalesce("reverse", F.array()),
        _sample_other_nodes(_LONG_RANGE_LINKS, num_nodes, seed),
    )
    return graph.join(reverse, "node", "left").select(
        "node", "vector", F.sort_array(F.array_distinct(links)).alias("links")
    )


@releasing_shuffles
def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    max_steps: int = 8,
    settled: float = 0.1,
    seed: int = 0,
) -> NeighbourGraph:
    """Index every valid ``(vec_id, embedding)`` row by Euclidean distance.

    NN-descent stops when the fraction of edges updated in an iteration is at most ``settled``, or
    after ``max_steps`` iterations. Rows are skipped if the id is null, or if the vector is null,
    all zeros, or contains a null or non-finite component. Shorter vectors are zero-padded.
    Identical vectors share one node, rows are deduplicated, other columns are ignored, and empty
    input produces an empty index.
    """
    valid_vectors = select_valid_vectors(embeddings)
    magnitude = F.array_max(F.transform("vector", lambda x: F.abs(x)))
    dimension, scale = valid_vectors.agg(
        F.max(F.size("vector")), F.round(F.avg(F.log2(magnitude)))
    ).first()
    # Distances are computed in single precision, on vectors scaled to a typical magnitude near 1.
    dimension = dimension or 1
    scale = 2.0 ** (scale or 0)
    padded = pad_vectors(valid_vectors, dimension)
    distinct_vectors = padded.select("vector").distinct()
    nodes = with_row_number(distinct_vectors, [F.xxhash64("vector"), "vector"])
    nodes = nodes.select((F.col("position") - 1).alias("node"), "vector")
    num_nodes = nodes.count()
    members = materialize(
        lookup_join(padded, nodes, "vector").select("vec_id", "node").distinct()
    )

    num_blocks = choose_block_count(
        embeddings.sparkSession, num_nodes * dimension, COMPONENTS_PER_BLOCK
    )
    descent = _NNDescent(num_nodes, dimension, num_blocks, degree, scale, seed)
    graph = materialize(descent.start(nodes), "graph")
    for step in range(max_steps):
        graph, update_counts = materialize_and_measure(
            descent.descend(graph, step), "graph", edges=F.sum("renewed")
        )
        if (update_counts["edges"] or 0) <= settled * degree * num_nodes:
            break
    graph = descent.rows(graph, dict(nodes.dtypes)["vector"])
    linked_nodes = materialize(_with_links(graph, degree, num_nodes, seed), "index")
    return NeighbourGraph(linked_nodes, members, num_nodes, dimension)
