"""Tests for connected components and nearest neighbours against brute-force implementations."""

import math
import random

import pytest

from filinglake.operators.components import find_connected_components
from filinglake.operators.neighbours import find_nearest_neighbours
from filinglake.session import create_local_df, session_settings
from tests.comparing import assert_same_rows

# Keep the edges spread across partitions so that no single task sees a whole component.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def brute_force_roots(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def test_components_with_long_chain_hub_and_duplicate_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(600), 600)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(1_300, spoke) for spoke in range(1_000, 1_600)]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(200)]
    edges += [(dst, src) for src, dst in edges[::10]]
    with session_settings(spark, NO_COALESCE_CONF):
        roots_df = find_connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), "a", "b"
        )
    assert_same_rows(roots_df, brute_force_roots(edges))


def test_components_ignore_self_loops_and_null_endpoints(spark):
    edges_df = create_local_df(spark, [(1, 1), (2, None)], "a bigint, b bigint")
    assert find_connected_components(edges_df, "a", "b").isEmpty()


def brute_force_neighbours(
    points: list[tuple[int, list[float]]], k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in points:
        candidates = sorted(
            (math.dist(query, point), point_id)
            for point_id, point in points
            if point_id != query_id
        )
        neighbours += [
            (query_id, rank, point_id, distance)
            for rank, (distance, point_id) in enumerate(candidates[:k], 1)
        ]
    return neighbours


def test_neighbours_are_exact_across_cells_and_with_duplicate_points(spark):
    rng = random.Random(6)
    coordinates = [[rng.gauss(0, scale) for scale in (1, 5, 0.01)] for _ in range(400)]
    coordinates += [[0.5, 0.5, 0.0]] * 200 + [[1e9, 0.0, 0.0]]
    points = list(enumerate(rng.sample(coordinates, len(coordinates))))
    points_df = create_local_df(spark, points, "id bigint, point array<double>")
    neighbours_df = find_nearest_neighbours(points_df, dimensions=3, k=5, cell_size=12)
    assert_same_rows(neighbours_df, brute_force_neighbours(points, 5))


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_neighbours_with_fewer_than_k_points(spark, n_points):
    points = [(i, [float(i**2)]) for i in range(n_points)]
    neighbours_df = find_nearest_neighbours(
        create_local_df(spark, points, "id bigint, point array<double>"), 1, 5
    )
    assert_same_rows(neighbours_df, brute_force_neighbours(points, 5))
