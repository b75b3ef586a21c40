"""Test graph algorithms against brute-force results on long chains, cycles and hub nodes."""

import random
from itertools import pairwise

from lendflow.operators import graph
from tests.support import brute_force
from tests.support.tables import assert_same_rows, create_df

_rng = random.Random(0)
CHAIN = list(pairwise(_rng.sample(range(1000, 1150), 150)))
RING = list(pairwise([*range(2000, 2020), 2000]))
RANDOM_EDGES = [(_rng.randrange(60), _rng.randrange(60)) for _ in range(80)]
HUB_EDGES = [
    *((node, 3000) for node in range(3001, 3040)),
    *((3000, node) for node in range(3040, 3080)),
]
EDGES = [*CHAIN, *RING, *RANDOM_EDGES, *HUB_EDGES, *HUB_EDGES[:3], (4000, 4000)]


def create_edges_df(spark, edges):
    return create_df(spark, "src int, dst int", edges)


def test_connected_components(spark, large_data_plans):
    roots = brute_force.find_connected_components(EDGES)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        graph.connected_components(create_edges_df(spark, EDGES)), expected
    )


def test_shortest_distances(spark):
    distances = brute_force.compute_all_pairs_distances(EDGES)
    nodes_df = create_df(
        spark, "node int, label int", [(node, node) for node in distances]
    )
    result_df = graph.shortest_distances(
        create_edges_df(spark, EDGES),
        nodes_df.toDF("node", "origin"),
        nodes_df.toDF("node", "goal"),
    )
    assert_same_rows(
        result_df, [(a, b, dist) for a in distances for b, dist in distances[a].items()]
    )


def test_strong_components(spark, large_data_plans):
    edges = [*RING, *RANDOM_EDGES, *HUB_EDGES, (3050, 3010)]
    reachable = brute_force.compute_all_pairs_distances(edges)
    components = {
        frozenset(b for b in reachable[a] if a in reachable[b]) for a in reachable
    }
    labels = dict(graph.strong_components(create_edges_df(spark, edges)).collect())
    actual = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert actual == {component for component in components if len(component) > 1}


def test_longest_distances(spark):
    edges = sorted(
        (a, b) for a, b in [*RANDOM_EDGES, *RING, (2000, 2019), (5, 2000)] if a < b
    )
    depths = {}
    for src, dst in edges:
        depths[dst] = max(depths.get(dst, 0), depths.get(src, 0) + 1)
    assert_same_rows(
        graph.longest_distances(create_edges_df(spark, edges)), depths.items()
    )


def test_longest_distances_avoids_join_explosion_at_hub(spark):
    """The hub connects ten billion node pairs, so enumerating them would hang the test."""
    edges_df = spark.range(1, 100_001).selectExpr(
        "stack(2, id, 0L, 0L, -id) AS (src, dst)"
    )
    depth_counts_df = graph.longest_distances(edges_df).groupBy("depth").count()
    assert_same_rows(depth_counts_df, [(1, 1), (2, 100_000)])


def test_graphs_without_edges(spark):
    empty_df = create_edges_df(spark, [])
    for algorithm in (
        graph.connected_components,
        graph.strong_components,
        graph.longest_distances,
    ):
        assert algorithm(empty_df).isEmpty()
