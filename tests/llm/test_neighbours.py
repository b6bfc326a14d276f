import math
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from martloom.llm import graph_search, neighbour_graph, parcels, queries
from martloom.llm.graph_search import search_graph
from martloom.llm.neighbour_graph import NeighbourGraph, build_graph
from martloom.llm.recall import measure_recall
from tests.building import make_df
from tests.comparing import collect_sorted
from tests.llm import brute_force, corpora

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def collect_neighbours(df):
    """Map each query ID to its ``(score, vec_id)`` pairs in rank order."""
    rows = collect_sorted(df, "query_id", "rank", "score", "vec_id")
    rows_by_query = {
        query_id: list(group) for query_id, group in groupby(rows, itemgetter(0))
    }
    assert all(
        [row[1] for row in group] == list(range(1, len(group) + 1))
        for group in rows_by_query.values()
    )
    return {
        query_id: [row[2:] for row in group]
        for query_id, group in rows_by_query.items()
    }


def recall(neighbours, vectors):
    hits = 0
    for query_id, top_k in neighbours.items():
        assert top_k == sorted(top_k) and len(top_k) == 10
        for score, vec_id in top_k:
            assert score == pytest.approx(
                math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
            )
        ground_truth = {
            vec_id for _, vec_id in brute_force.nearest_neighbours(vectors, query_id)
        }
        hits += sum(vec_id in ground_truth for _, vec_id in top_k)
    return hits / (10 * len(neighbours))


@pytest.mark.usefixtures("as_if_large")
def test_recall_on_clusters_with_heavily_duplicated_vector(spark, tmp_path):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24)) * 3
    points = centres[rng.integers(30, size=4500)] + rng.normal(size=(4500, 24))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, list(vectors.items()))
    build_graph(embeddings).save(str(tmp_path / "index"))
    graph = NeighbourGraph.load(spark, str(tmp_path / "index"))
    assert (graph.size, graph.members.count()) == (3001, 4500)
    neighbours = collect_neighbours(
        search_graph(embeddings.filter("vec_id % 50 = 0"), graph)
    )
    assert len(neighbours) == 90 and recall(neighbours, vectors) >= 0.95


def test_search_widens_beam_to_maintain_recall(spark):
    # A low graph degree makes a small index as hard to search as a very large one.
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(1200, 64)).tolist()))
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, list(vectors.items()))
    graph = build_graph(embeddings, degree=2, max_steps=1)
    neighbours = collect_neighbours(
        search_graph(embeddings.filter("vec_id % 40 = 0"), graph)
    )
    assert len(neighbours) == 30 and recall(neighbours, vectors) >= 0.95


def test_query_messages_are_batched_per_block(spark, monkeypatch):
    message_counts = []
    original_materialize = graph_search.materialize_and_measure

    def materialize_spy(*args, **kwargs):
        messages, metrics = original_materialize(*args, **kwargs)
        message_counts.append(messages.count())
        return messages, metrics

    monkeypatch.setattr(graph_search, "materialize_and_measure", materialize_spy)
    vectors = dict(
        enumerate(np.random.default_rng(3).normal(size=(300, 8)).tolist(), start=-150)
    )
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, list(vectors.items()))
    neighbours = collect_neighbours(
        search_graph(embeddings, build_graph(embeddings, max_steps=1))
    )
    assert len(neighbours) == 300 and recall(neighbours, vectors) >= 0.95
    # Each of the eight query cohorts has one state row and at most one request to each of eight blocks.
    assert max(message_counts) <= 8 * (1 + 8)


def test_two_phase_hub_edge_sampling_matches_single_pass():
    edges = pa.table({"node": np.arange(1000), "neighbour": [7] * 997 + [8] * 3})
    partial_samples = [
        neighbour_graph._sample_edges(edges.slice(n, 100), 5, 0)
        for n in range(0, 1000, 100)
    ]
    sampled_edges = neighbour_graph._sample_edges(
        pa.concat_tables(partial_samples), 5, 0
    )
    assert sampled_edges == neighbour_graph._sample_edges(edges, 5, 0)
    assert sampled_edges["neighbour"].to_pylist() == [7] * 5 + [8] * 3


def test_measure_recall_returns_fraction_of_true_neighbours_found(spark):
    embeddings = make_df(
        spark, EMBEDDINGS_SCHEMA, [(n, [2.0**n]) for n in range(9)] + [(9, None)]
    ).repartition(3)
    neighbours = make_df(
        spark, "query_id bigint, vec_id bigint", [(0, 1), (0, 2), (8, 7), (8, 0)]
    )
    assert (
        measure_recall(neighbours, embeddings.filter("vec_id % 8 = 0"), embeddings, k=2)
        == 0.75
    )


def test_edge_case_rows_and_distance_ties(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [1.0, 1.0]),
        (4, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=5)]
    embeddings = corpora.with_conflicting_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, rows)
    )
    assert collect_neighbours(search_graph(embeddings, build_graph(embeddings))) == {
        1: [(0.0, 4), (1.0, 2), (1.0, 3)],
        2: [(1.0, 1), (1.0, 4), (math.sqrt(2), 3)],
        3: [(1.0, 1), (1.0, 4), (math.sqrt(2), 2)],
        4: [(0.0, 1), (1.0, 2), (1.0, 3)],
    }


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_no_candidates(spark, rows):
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    assert search_graph(embeddings, build_graph(embeddings)).collect() == []


def test_recall_on_sample_embeddings(spark, larger_tables):
    rows = corpora.read_sorted_rows(larger_tables, "embeddings", "vec_id")
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    result = queries.nearest_neighbours(spark, larger_tables)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    neighbours = collect_neighbours(result)
    assert list(neighbours) == [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert recall(neighbours, vectors) >= 0.95
