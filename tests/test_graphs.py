"""Test graph operators and plans against brute-force reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martloom.operators import graphs
from martloom.operators.pagerank import pagerank
from martloom.plans import network, passengers
from tests.building import (
    make_airports,
    timestamp_at,
    make_tickets,
    flight,
    make_df,
    make_source,
)
from tests.comparing import collect_sorted, run_sql


def exact_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def exact_pagerank(nodes, edges, damping=0.85):
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport)
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.usefixtures("as_if_large")
def test_missing_pairs_are_complement_of_existing_pairs(spark):
    all_pairs = list(itertools.combinations(range(14), 2))
    existing_pairs = {
        *random.Random(3).sample(all_pairs, 40),
        *((0, b) for b in range(1, 14)),
    }
    nodes = make_df(spark, "n int", [(n,) for n in range(14)])
    missing = graphs.find_missing_pairs(
        nodes, make_df(spark, "x int, y int", list(existing_pairs))
    )
    assert collect_sorted(missing) == sorted(set(all_pairs) - existing_pairs)


def test_hop_distances_on_ring_graph(spark):
    ring = [(n, (n + 1) % 9) for n in range(9)]
    edges = make_df(spark, "x int, y int", [*ring, (1, 0), (4, 4), (21, 20)])
    expected = [
        (a, b, min(b - a, 9 - b + a)) for a, b in itertools.combinations(range(9), 2)
    ]
    assert collect_sorted(graphs.compute_hop_distances(edges)) == [
        *expected,
        (20, 21, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(60)] + [(400, n) for n in range(300, 400)]
    edges += [tuple(rng.sample(range(500, 600), 2)) for _ in range(50)]
    labels = exact_connected_components(edges)
    sizes = Counter(labels.values())
    result = graphs.connected_components(
        make_df(spark, "x int, y int", [*edges, (999, 999)])
    )
    assert collect_sorted(result) == sorted(
        (node, label, sizes[label]) for node, label in labels.items()
    )


def test_find_roots_handles_long_chains_and_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 71)]
    cycles = [(100, 101), (101, 102), (102, 100), (103, 100), (200, 200)]
    result = graphs.find_roots(make_df(spark, "child int, owner int", chain + cycles))
    assert collect_sorted(result) == [(n, 0, n) for n, _ in chain] + [
        (n, None, None) for n, _ in cycles
    ]


def test_pagerank_with_dangling_nodes_and_rank_sink(spark):
    rng, nodes = random.Random(2), list(range(33))
    edges = [
        (a, b, rng.randrange(1, 9)) for a in range(24) for b in rng.sample(range(27), 3)
    ]
    edges += [(0, 30, 1), (30, 31, 1), (31, 32, 1), (32, 30, 1)]
    scores = pagerank(
        make_df(spark, "n int", list(zip(nodes))),
        make_df(spark, "x int, y int, w int", edges),
    )
    assert dict(scores.collect()) == pytest.approx(
        exact_pagerank(nodes, edges), abs=1e-11
    )


def test_missing_pairs_are_distributed_across_partitions(spark):
    nodes = spark.range(2000)
    pairs = graphs.find_missing_pairs(
        nodes, nodes.filter("id < 1999").selectExpr("id", "id + 1")
    )
    sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 1999 * 1998 // 2 and max(sizes) < sum(sizes) / 6


def test_hub_rank_matches_exact_pagerank(spark, sample_tables):
    codes = run_sql("SELECT airport_code FROM airports", sample_tables)[0].to_pylist()
    edges_sql = "SELECT departure_airport, arrival_airport, 1 FROM flights WHERE status = 'Arrived'"
    edges = [
        tuple(row.values()) for row in run_sql(edges_sql, sample_tables).to_pylist()
    ]
    expected = exact_pagerank(
        codes, [edge for edge in edges if {*edge[:2]} <= {*codes}]
    )
    result = dict(network.airport_hub_rank(spark, sample_tables).collect())
    assert result == pytest.approx(expected, rel=1e-9)


def test_hub_rank_is_uniform_without_flights(spark):
    source = make_source(spark, airports=make_airports(A="a", B="b"))
    assert collect_sorted(network.airport_hub_rank(spark, source)) == [
        ("A", 0.5),
        ("B", 0.5),
    ]


def test_traveller_groups_on_sample_tables(spark, sample_tables):
    query = """SELECT passenger_id, min(passenger_id) OVER (PARTITION BY book_ref) FROM tickets
               WHERE passenger_id IS NOT NULL"""
    labels = exact_connected_components(
        [(*r.values(),) for r in run_sql(query, sample_tables).to_pylist()]
    )
    sizes = Counter(labels.values())
    expected = sorted(
        (passenger, label, sizes[label]) for passenger, label in labels.items()
    )
    assert (
        collect_sorted(passengers.co_traveller_groups(spark, sample_tables)) == expected
    )


def test_null_ids_do_not_link_travellers(spark):
    source = make_source(
        spark, tickets=make_tickets(x=["b", None, "b"], y=["a", None], z=[None])
    )
    assert collect_sorted(passengers.co_traveller_groups(spark, source)) == [
        ("a", "a", 1),
        ("b", "b", 1),
    ]


def test_earliest_arrivals_respect_layovers(spark):
    flights = [
        flight(1, "M-X", 0, 1),
        flight(2, "X-A", 1.75, 3),
        flight(3, "X-B", 1.74, 2),
        flight(4, "M-A", 0.5, 9),
        flight(5, "A-B", 50, 51, status=None),
        flight(6, "M-C", -0.01, 1),
        flight(7, "M-C", 1, 2, status="Cancelled"),
        flight(8, "M-C", 2, 2),
        flight(9, "A-N", 4, 5),
    ]
    airports = make_airports(M="Москва", N="Москва", A="a", B="b", C="a")
    result = network.earliest_arrivals(
        spark, make_source(spark, flights=flights, airports=airports)
    )
    assert collect_sorted(result) == [
        ("A", timestamp_at(3)),
        ("B", timestamp_at(51)),
        ("C", None),
        ("M", timestamp_at()),
        ("N", timestamp_at()),
    ]
