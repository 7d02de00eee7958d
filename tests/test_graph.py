"""Tests for graph algorithms against brute-force references on sample data and edge cases."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from odflow.graph import paths, queries, sql
from odflow.graph.communities import mobility_communities
from odflow.graph.components import connected_components
from odflow.graph.pagerank import pagerank
from odflow.graph.reach import temporal_reach
from odflow.graph.regions import dominant_flow_regions
from odflow.operators.transitions import zone_moves
from odflow.sources.tables import read_pings, create_small_df
from tests.comparing import assert_same_rows, rows_of, run_sql, run_sql_to_pandas

EDGES_SCHEMA = "source string, target string"


def build_adjacency_matrix(
    edges: list[tuple], fill_value: float = 0.0
) -> tuple[list[str], np.ndarray]:
    """Return the sorted nodes and adjacency matrix for (source, target, weight) edges."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, weight in edges:
        matrix[node_index[source], node_index[target]] = weight
    return nodes, matrix


def generate_random_edges(
    n_nodes: int, n_edges: int, seed: int
) -> list[tuple[str, str]]:
    nodes = [f"n{i:02}" for i in range(n_nodes)]
    return random.Random(seed).sample(list(permutations(nodes, 2)), n_edges)


def compute_reference_pagerank(edges: list[tuple]) -> dict[str, float]:
    nodes, weights = build_adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - transition.T, np.full(len(nodes), 0.15 / len(nodes))
    )
    return dict(zip(nodes, scores))


def test_pagerank_on_sample_tables(spark, tables):
    moves = run_sql_to_pandas(tables, sql.ZONE_MOVES)
    edges = [(*edge, n) for edge, n in Counter(zip(moves.source, moves.target)).items()]
    scores = dict(rows_of(queries.zone_pagerank(spark, tables)))
    assert scores == pytest.approx(compute_reference_pagerank(edges), rel=1e-8)


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b", 1)],
        [("a", "b", 1), ("b", "a", 1)],
        [
            ("in", "a", 9),
            ("in", "dead end", 1),
            ("a", "b", 1),
            ("b", "c", 1),
            ("c", "a", 1),
        ],
    ],
    ids=["one edge", "a pair", "a trap and a dead end"],
)
def test_pagerank_on_degenerate_graphs(spark, edges):
    scores = pagerank(create_small_df(spark, edges, f"{EDGES_SCHEMA}, n_moves bigint"))
    assert dict(rows_of(scores)) == pytest.approx(
        compute_reference_pagerank(edges), rel=1e-8
    )


def compute_reference_components(edges: list[tuple], strong: bool) -> list[tuple]:
    nodes, reachable = build_adjacency_matrix([(*edge, 1) for edge in edges])
    reachable = (reachable if strong else reachable + reachable.T) + np.eye(len(nodes))
    for _ in range(len(nodes).bit_length()):
        reachable = np.sign(reachable @ reachable)
    same_component = reachable * reachable.T
    return [
        (node, nodes[row.argmax()], int(row.sum()))
        for node, row in zip(nodes, same_component)
    ]


def test_strong_components_on_sample_tables(spark, tables):
    expected = [
        (band, *row)
        for band, moves in run_sql_to_pandas(tables, sql.ZONE_MOVES).groupby("band_no")
        for row in compute_reference_components(
            list(zip(moves.source, moves.target)), strong=True
        )
    ]
    assert rows_of(queries.band_strong_components(spark, tables)) == expected


@pytest.mark.parametrize("strong", [True, False])
def test_components_on_cycles_chains_and_random_graphs(spark, strong):
    cycle = [(f"r{i}", f"r{(i + 1) % 7}") for i in range(7)]
    chain = [(f"c{i}", f"c{i + 1}") for i in range(6)]
    graphs = [
        [*cycle, *chain, ("r0", "x"), ("x", "y"), ("y", "x")],
        generate_random_edges(12, 20, seed=1),
    ]
    rows = [(key, *edge) for key, edges in enumerate(graphs) for edge in edges * 2]
    edges = create_small_df(spark, rows, f"key int, {EDGES_SCHEMA}")
    assert rows_of(connected_components(edges, ["key"], strong=strong)) == [
        (key, *row)
        for key, graph in enumerate(graphs)
        for row in compute_reference_components(graph, strong)
    ]


def compute_reference_paths_and_betweenness(
    edges: list[tuple],
) -> tuple[list[tuple], dict[str, float]]:
    """Compute fastest paths with Floyd-Warshall, and betweenness by counting tied fastest paths."""
    nodes, travel_times = build_adjacency_matrix(edges, np.inf)
    n = len(nodes)
    cost = travel_times * n + 1
    np.fill_diagonal(cost, 0)
    for via in range(n):
        cost = np.minimum(cost, cost[:, [via]] + cost[via])
    reachable = np.isfinite(cost)
    seconds = np.floor(cost / n)
    n_paths = np.eye(n)
    for origin in range(n):
        for node in np.argsort(seconds[origin])[1 : reachable[origin].sum()]:
            predecessors = (
                seconds[origin] + travel_times[:, node] == seconds[origin, node]
            )
            n_paths[origin, node] = n_paths[origin, predecessors].sum()
    np.fill_diagonal(n_paths, 0)
    betweenness = {}
    for via, name in enumerate(nodes):
        on_fastest_path = (seconds[:, [via]] + seconds[via] == seconds) & (n_paths > 0)
        n_paths_via = np.outer(n_paths[:, via], n_paths[via])
        betweenness[name] = (
            n_paths_via[on_fastest_path] / n_paths[on_fastest_path]
        ).sum()
    fastest_paths = [
        (nodes[a], nodes[b], *divmod(int(cost[a, b]), n))
        for a, b in np.argwhere(n_paths)
    ]
    return fastest_paths, betweenness


def test_paths_and_betweenness_on_sample_tables(spark, tables):
    expected_paths, expected_betweenness = compute_reference_paths_and_betweenness(
        list(run_sql_to_pandas(tables, sql.MEDIAN_LINKS).itertuples(index=False))
    )
    assert rows_of(queries.fastest_municipal_paths(spark, tables)) == expected_paths
    assert dict(rows_of(queries.municipal_betweenness(spark, tables))) == pytest.approx(
        expected_betweenness
    )


def test_paths_and_betweenness_with_many_ties(spark):
    rng = random.Random(2)
    rows = [
        (*edge, rng.randint(1, 2)) for edge in generate_random_edges(12, 30, seed=4)
    ] + [("x", "y", 5)]
    edges = create_small_df(spark, rows, f"{EDGES_SCHEMA}, seconds bigint")
    expected_paths, expected_betweenness = compute_reference_paths_and_betweenness(rows)
    assert any(score % 1 for score in expected_betweenness.values())
    assert rows_of(paths.fastest_paths(edges)) == expected_paths
    assert dict(rows_of(paths.betweenness(edges))) == pytest.approx(
        expected_betweenness
    )


def test_temporal_reach_handles_ties_and_duplicates(spark, awkward):
    reach = temporal_reach(zone_moves(read_pings(spark, awkward)))
    assert_same_rows(reach, run_sql(awkward, sql.TEMPORAL_REACH))


def test_dominant_flow_regions_resolve_long_parent_chain_to_centre(spark):
    moves = [(f"z{i:02}", f"z{i + 1:02}") for i in range(12) for _ in range(i + 1)]
    regions = dominant_flow_regions(
        create_small_df(spark, [*moves, ("a", "b")], EDGES_SCHEMA)
    )
    chain = [(f"z{i:02}", "z11", abs(11 - i)) for i in range(13)]
    assert rows_of(regions, "cvegeo", "centre", "depth") == [
        ("a", "a", 0),
        ("b", "b", 0),
        *chain,
    ]


def compute_modularity(moves: pd.DataFrame, zone_to_community) -> float:
    sources = moves.source.map(zone_to_community)
    targets = moves.target.map(zone_to_community)
    degree_fractions = pd.concat([sources, targets]).value_counts(normalize=True)
    return (sources == targets).mean() - (degree_fractions**2).sum()


def test_communities_have_higher_modularity_than_administrative_regions(
    spark, large_tables
):
    moves = run_sql_to_pandas(large_tables, sql.ZONE_MOVES)
    zones = queries.mobility_communities(spark, large_tables).toPandas()
    assert sorted(zip(zones.cvegeo, zones.strength)) == sorted(
        Counter([*moves.source, *moves.target]).items()
    )
    assert zones.community.equals(zones.groupby("community").cvegeo.transform("min"))
    baseline = max(
        compute_modularity(moves, lambda zone: zone[:digits]) for digits in (2, 5)
    )
    assert (
        compute_modularity(moves, dict(zip(zones.cvegeo, zones.community)))
        > baseline + 0.02
    )


@pytest.mark.parametrize("block_edges", [1000, 20])
def test_detects_planted_communities(spark, block_edges):
    cliques = [[f"{name}{i}" for i in range(5)] for name in "abc"]
    moves = [pair for clique in cliques for pair in permutations(clique, 2)]
    moves += [("a0", "b0"), ("b1", "c1"), ("x0", "x1")]
    communities = mobility_communities(
        create_small_df(spark, moves, EDGES_SCHEMA), block_edges=block_edges
    )
    labels = rows_of(communities, "cvegeo", "community")
    assert labels == [(zone, zone[0] + "0") for zone in [*sum(cliques, []), "x0", "x1"]]


def test_communities_are_independent_of_default_parallelism(spark, tables, monkeypatch):
    def detect_communities(parallelism: int) -> list[tuple]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        return rows_of(queries.mobility_communities(spark, tables))

    assert detect_communities(2) == detect_communities(64)
