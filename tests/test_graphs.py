"""Test the graph algorithms against reference implementations."""

import heapq
import random

import numpy as np
import pytest

from playledger.analytics import jobs, sql
from playledger.operators.graph import shortest_paths, connected_components, page_rank
from tests.support.tables import assert_same_rows, sql_rows


def solve_pagerank(nodes, edges):
    index = {node: n for n, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = 1
    degrees = adjacency.sum(axis=0).astype(int)
    adjacency[:, degrees == 0] = 1
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0), teleport
    )
    return {
        node: (int(degrees[n]), pytest.approx(ranks[n], rel=1e-8))
        for node, n in index.items()
    }


def dijkstra(edges):
    paths = []
    for origin in {edge[0] for edge in edges}:
        distances, queue = {}, [(0, 0, origin)]
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = (cost, hops)
                for _, target, weight in (edge for edge in edges if edge[0] == node):
                    heapq.heappush(queue, (cost + weight, hops + 1, target))
        paths += [
            (origin, node, *distance)
            for node, distance in distances.items()
            if node != origin
        ]
    return paths


def test_connected_components_on_long_paths_cycle_and_star(spark):
    shuffled = random.Random(3).sample(range(1000, 1500), 500)
    edges = [(n, n + 1) for n in range(300)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2000, 2001), (2001, 2002), (2002, 2000)] + [
        (3999, n) for n in range(3000, 3400)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert_same_rows(
        components_df.collect(),
        [
            (node, node // 1000 * 1000)
            for node in {endpoint for edge in edges for endpoint in edge}
        ],
    )


def test_page_rank_on_star_path_and_isolated_nodes(spark):
    edges = (
        [(0, n) for n in range(1, 200)]
        + [(n, n + 1) for n in range(199, 240)]
        + [(250, 251)]
    )
    expected = solve_pagerank(range(260), edges)
    degrees_df = spark.createDataFrame(
        [(node, values[0]) for node, values in expected.items()],
        "node long, degree long",
    )
    ranks_df = page_rank(
        degrees_df, spark.createDataFrame(edges, "node long, other long")
    )
    assert {
        node: (degree, rank) for node, degree, rank in ranks_df.collect()
    } == expected


def test_party_influence(spark, sample_dir):
    characters = [
        name for (name,) in sql_rows(sample_dir, f"{sql.PARTY_EDGES} FROM characters")
    ]
    expected = solve_pagerank(
        characters, sql_rows(sample_dir, f"{sql.PARTY_EDGES} FROM links")
    )
    assert {
        name: (degree, rank)
        for name, degree, rank in jobs.party_influence(spark, sample_dir).collect()
    } == expected


def test_shortest_paths_with_zero_cost_cycles_ties_and_cheaper_multi_hop_path(spark):
    edges = [(n, n + 1, 1) for n in range(20)] + [
        (0, 20, 21),
        (0, 2, 2),
        (5, 30, 0),
        (30, 5, 0),
        (40, 41, 7),
    ]
    paths_df = shortest_paths(
        spark.createDataFrame(edges, "origin long, target long, cost long")
    )
    assert_same_rows(paths_df.collect(), dijkstra(edges))


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_fastest_routes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = sql_rows(
        data_dir,
        f"SELECT from_zone, to_zone, median_seconds FROM ({sql.ZONE_TRANSITIONS})",
    )
    assert_same_rows(jobs.fastest_routes(spark, data_dir).collect(), dijkstra(edges))
