"""Graph algorithms on edge tables, implemented with joins and aggregations.

An edge table has two positional columns and no nulls. Each iteration is materialized in the scratch
directory to truncate lineage, so a lost executor costs at most one iteration. There is no iteration
limit: each algorithm runs until it converges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.combine import union_all
from martloom.operators.ordered import OrderedGroups, next_row, with_row_number
from martloom.operators.sizes import is_small, repartition_if_small
from martloom.operators.skew import HotKeys, lookup_join, skewed_join
from martloom.scratch import materialize, materialize_and_count, materialize_and_measure
from martloom.session import get_shuffle_partitions

# Gaps between a node's neighbor indices are exploded in chunks of at most this many pairs.
_PAIRS_PER_CHUNK = 512


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    src, dst = (F.col(name) for name in edges.columns)
    forward = F.struct(src.alias("a"), dst.alias("b"))
    reverse = F.struct(dst.alias("a"), src.alias("b"))
    return edges.select(F.inline(F.array(forward, reverse)))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return the edges and their reverses as distinct ``(a, b)`` rows."""
    return _add_reverse_edges(edges).distinct()


def find_missing_pairs(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the pairs ``a < b`` of ``nodes`` absent from ``pairs``. Both inputs must be distinct.

    To avoid a cross join, nodes are indexed in sort order and only the gaps between each node's
    neighbor indices are exploded. The cost is proportional to the input size plus the output size.
    """
    pairs = pairs if is_small(pairs) else materialize(pairs, "pairs")
    indexed_nodes = with_row_number(nodes.toDF("node"), ["node"])
    left = indexed_nodes.toDF("a", "i")
    right = indexed_nodes.toDF("b", "j")
    existing_pairs = lookup_join(
        lookup_join(pairs.toDF("a", "b"), left, "a"), right, "b"
    ).select("a", "j")
    # A node's first gap starts after its own index, and its last gap ends at the node count.
    boundaries = existing_pairs.union(left)
    gaps = OrderedGroups.of(boundaries, ["a"], ["j"]).scan(next=next_row("j")).rows()
    gap_end = F.coalesce(F.col("next.j") - 1, indexed_nodes.agg(F.count("*")).scalar())
    chunks = (
        gaps.select("a", (F.col("j") + 1).alias("start"), gap_end.alias("end"))
        .filter(F.col("start") <= F.col("end"))
        .withColumn(
            "start", F.explode(F.sequence("start", "end", F.lit(_PAIRS_PER_CHUNK)))
        )
    )
    # Without an explicit partition count, Spark would size tasks by chunks, not by exploded pairs.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(nodes.sparkSession), "a", "start"
    )
    chunk_end = F.least("end", F.col("start") + (_PAIRS_PER_CHUNK - 1))
    missing_pairs = repartitioned.select(
        "a", F.explode(F.sequence("start", chunk_end)).alias("j")
    )
    return missing_pairs.join(right, "j").select("a", "b")


def compute_hop_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest-path ``hops`` for each connected pair ``a < b`` of an undirected graph.

    Runs a breadth-first search from all nodes at once. Only the frontier is expanded, and in an
    undirected graph it can revisit only nodes from the current or previous level.
    """
    undirected_edges, frontier_size = materialize_and_count(
        to_undirected(edges).filter(F.col("a") != F.col("b")), "links"
    )
    next_hops = undirected_edges.toDF("b", "onward")
    levels = [undirected_edges]
    while frontier_size:
        frontier = repartition_if_small(levels[-1], "a")
        expanded = skewed_join(frontier, next_hops, "b").select(
            "a", F.col("onward").alias("b")
        )
        candidates = expanded.filter(F.col("a") != F.col("b")).withColumn(
            "known", F.lit(False)
        )
        visited = union_all(levels[-2:]).withColumn("known", F.lit(True))
        reached = (
            candidates.union(visited)
            .groupBy("a", "b")
            .agg(F.bool_or("known").alias("known"))
        )
        level, frontier_size = materialize_and_count(
            reached.filter(~F.col("known")).drop("known"), "level"
        )
        levels.append(level)
    distances = union_all(
        level.withColumn("hops", F.lit(hops))
        for hops, level in enumerate(levels, start=1)
    )
    return distances.filter(F.col("a") < F.col("b"))


def _materialize_simple_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate undirected edges, then materialize and count the result."""
    a, b = (F.col(name) for name in edges.columns)
    canonical_edges = edges.filter(a != b).select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    )
    return materialize_and_count(canonical_edges.distinct(), "edges")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``component``: the node with the smallest hash within two hops."""
    src_rank, dst_rank = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    )
    undirected_edges = _add_reverse_edges(edges)
    one_hop_min = undirected_edges.groupBy("b").agg(
        F.min(F.least(src_rank, dst_rank)).alias("best")
    )
    two_hop_groups = lookup_join(undirected_edges, one_hop_min, "b").groupBy(
        F.col("a").alias("node")
    )
    return materialize(
        two_hop_groups.agg(F.min("best")["node"].alias("component")), "merges"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its component's ``first`` node and ``size``.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): nodes merge into a nearby node
    chosen by random rank until no edges remain. Each iteration removes a constant fraction of the
    nodes regardless of topology, so long chains take O(log n) iterations and a star takes one.
    """
    merge_history = []
    remaining_edges, edge_count = _materialize_simple_edges(edges)
    while edge_count or not merge_history:
        merge_targets = _find_merge_targets(remaining_edges, seed=len(merge_history))
        merge_history.append(merge_targets)
        src_relabeled = lookup_join(
            remaining_edges, merge_targets.toDF("a", "new_a"), "a"
        )
        relabeled = lookup_join(
            src_relabeled,
            merge_targets.toDF("b", "new_b"),
            "b",
            hot=HotKeys(remaining_edges, "b"),
        )
        remaining_edges, edge_count = _materialize_simple_edges(
            relabeled.select("new_a", "new_b")
        )

    # Propagate labels in reverse order: each node inherits its merge target's final label.
    labels = merge_history.pop()
    for merge_targets in reversed(merge_history):
        joined = lookup_join(
            merge_targets, labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    labels = materialize(labels, "components")
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    return lookup_join(labels, component_stats, "component").drop("component")


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given one ``(node, parent)`` row per node.

    A root is a node with no row of its own. Both results are null if the path leads into a cycle.
    Pointer jumping doubles the distance covered per iteration, so depth n takes log n iterations.
    """
    node_col, parent_col = parents.columns
    initial_pointers = parents.select(
        F.col(node_col).alias("node"),
        F.col(parent_col).alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("settled"),
    )
    is_resolved = F.col("settled")
    ancestor = F.col("above")
    pointers, unresolved_count = materialize_and_count(initial_pointers, "pointers")
    while unresolved_count:
        targets = pointers.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "settled").alias("above"),
        )
        updated_pointers = lookup_join(
            pointers.filter(~is_resolved), targets, "root", "left"
        ).select(
            "node",
            F.coalesce(ancestor["root"], "root").alias("root"),
            (F.col("depth") + F.zeroifnull(ancestor["depth"])).alias("depth"),
            (ancestor.isNull() | ancestor["settled"]).alias("settled"),
        )
        pointers, metrics = materialize_and_measure(
            pointers.filter(is_resolved).union(updated_pointers),
            "pointers",
            unsettled=F.count_if(~is_resolved),
        )
        # The shortest pending acyclic path always resolves, so no progress means only cycles remain.
        if metrics["unsettled"] == unresolved_count:
            break
        unresolved_count = metrics["unsettled"]
    return pointers.select(
        "node",
        F.when(is_resolved, F.col("root")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
    )


def compute_earliest_arrivals(connections: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the earliest arrival ``time`` at each ``node`` reachable through the timetable.

    ``connections`` are ``(node, destination, leaves, arrives)`` with ``arrives`` after ``leaves``,
    and ``origins`` are ``(node, time)``. Times are numeric. Each iteration relaxes only the
    connections from nodes whose arrival time improved in the previous iteration.
    """
    fastest_connections = (
        connections.toDF("node", "destination", "leaves", "arrives")
        .groupBy("node", "destination", "leaves")
        .agg(F.min("arrives").alias("arrives"))
    )
    timetable = materialize(fastest_connections, "timetable")
    arrival_time = F.col("time")
    is_improved = F.col("improved")
    arrivals = origins.toDF("node", "time").withColumn("improved", F.lit(True))
    while True:
        arrivals, metrics = materialize_and_measure(
            arrivals, "times", since=F.min(F.when(is_improved, arrival_time))
        )
        if metrics["since"] is None:
            return arrivals.drop("improved")
        departures = timetable.filter(F.col("leaves") >= metrics["since"])
        feasible = lookup_join(departures, arrivals.filter(is_improved), "node").filter(
            F.col("leaves") >= arrival_time
        )
        candidates = feasible.select(
            F.col("destination").alias("node"), F.col("arrives").alias("offer")
        )
        best_time = F.min("time")
        candidate_time = F.min("offer")
        arrivals = (
            arrivals.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.least(best_time, candidate_time).alias("time"),
                F.coalesce(candidate_time < best_time, best_time.isNull()).alias(
                    "improved"
                ),
            )
        )
