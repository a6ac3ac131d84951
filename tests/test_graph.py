"""Tests for graph operators on long chains, high-degree nodes and cycles."""

from __future__ import annotations

import random

from tests.support import assert_same_rows
from tieout.frames import create_local_frame
from tieout.operators import graph
from tieout.operators.graph import connected_components, shortest_hops


def test_shortest_hops_traverses_long_cycle(spark):
    edges = create_local_frame(
        spark,
        [(n, (n - 1) % 300) for n in range(300)] + [(200, 10)],
        "node int, next int",
    )
    hops_df = shortest_hops(edges, create_local_frame(spark, [(0,)], "node int"))
    assert_same_rows(hops_df, [(n, 0, n if n < 200 else n - 189) for n in range(300)])


def test_nearest_only_selects_closest_target_and_breaks_ties_by_lowest_id(spark):
    edges = create_local_frame(
        spark, [(3, 1), (3, 2), (4, 3), (4, 2), (2, 1), (9, 8)], "node int, next int"
    )
    hops_df = shortest_hops(
        edges, create_local_frame(spark, [(1,), (2,)], "node int"), nearest_only=True
    )
    assert_same_rows(hops_df, [(1, 1, 0), (2, 2, 0), (3, 1, 1), (4, 2, 1)])


def test_multiple_parents_do_not_cause_join_explosion(spark, monkeypatch):
    rng, width, levels = random.Random(5), 40, 12
    candidates = {
        node: range(node // width * width - width, node // width * width)
        for node in range(width, width * levels)
    }
    parents = {node: rng.sample(level, 2) for node, level in candidates.items()}
    expected_hops = {parents[width][0]: 0}
    for node, node_parents in parents.items():
        if parent_hops := [
            expected_hops[parent] for parent in node_parents if parent in expected_hops
        ]:
            expected_hops[node] = min(parent_hops) + 1
    original_join = graph.balanced_join
    join_row_counts = []

    def join_spy(*args):
        joined_df = original_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(graph, "balanced_join", join_spy)
    target = min(expected_hops)
    edges = [
        (node, parent)
        for node, node_parents in parents.items()
        for parent in node_parents
    ]
    targets = create_local_frame(spark, [(target,)], "node int")
    hops_df = shortest_hops(
        create_local_frame(spark, edges, "node int, next int"), targets
    )
    assert_same_rows(
        hops_df, [(node, target, hops) for node, hops in expected_hops.items()]
    )
    assert 0 < sum(join_row_counts) <= 4 * (len(edges) + len(expected_hops))


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, n) for n in range(100, 150)],
        (100, 150),
        (500, 500),
    ]
    components_df = connected_components(
        create_local_frame(spark, edges, "one int, other int")
    )
    assert_same_rows(components_df, [(n, 0 if n < 100 else 100) for n in range(151)])
