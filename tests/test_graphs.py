"""Tests for graph operators against brute-force reference implementations."""

import random
from functools import cache

import pytest
from keepstep.checkpoints import Checkpoint
from keepstep.operators.graphs import (
    compute_topological_levels,
    find_cycle_members,
    find_upstream_nodes,
)
from tests.support import assert_rows_equal, create_df, get_query_plan

RNG = random.Random(5)
GRAPHS = {
    "self": ["aa", "ba", "ba"],
    "diamond": ["ba", "ca", "db", "dc", "da", "ed"],
    "ring with tails": ["bc", "cd", "db", "ba", "ed", "cc"],
    "rings in a row": ["ab", "ba", "bc", "cd", "dc", "de", "ef", "fg", "gf"],
    **{
        f"random {n}": ["".join(RNG.choices("abcdefgh", k=2)) for _ in range(10)]
        for n in range(12)
    },
}


def compute_distances(edges, start) -> dict:
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            parent for child, parent in edges if child in frontier
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def compute_expected_results(
    name: str, edges: list[str]
) -> tuple[list[tuple], list[tuple]]:
    nodes = set("".join(edges))
    parents = {
        node: {parent for child, parent in edges if child == node != parent}
        for node in nodes
    }
    reachable = {node: compute_distances(edges, node) for node in nodes}
    cycle_members = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in nodes
    }

    @cache
    def compute_level(node: str) -> int | None:
        if any(len(cycle_members[other]) > 1 for other in reachable[node]):
            return None
        return max((compute_level(parent) + 1 for parent in parents[node]), default=0)

    return (
        [(name, node, len(parents[node]), compute_level(node)) for node in nodes],
        [
            (name, node, min(members))
            for node, members in cycle_members.items()
            if members
        ],
    )


def test_topological_levels_and_cycles_match_brute_force(spark, any_join_strategy):
    edges = [(name, *edge) for name, graph in GRAPHS.items() for edge in graph]
    edges_df = create_df(spark, "graph string, child string, parent string", *edges)
    expected = [compute_expected_results(name, graph) for name, graph in GRAPHS.items()]
    assert_rows_equal(
        compute_topological_levels(edges_df),
        [row for levels, _ in expected for row in levels],
    )
    assert_rows_equal(
        find_cycle_members(edges_df), [row for _, cycles in expected for row in cycles]
    )


def test_handles_long_chain_and_cycle(spark):
    edges = [
        (graph, f"{n + 1}", f"{n}") for graph in ("chain", "ring") for n in range(5000)
    ] + [("ring", "0", "5000")]
    edges_df = create_df(spark, "graph string, child string, parent string", *edges)
    assert_rows_equal(
        compute_topological_levels(edges_df).dropna().select("node", "wave"),
        [(f"{n}", n) for n in range(5001)],
    )
    assert_rows_equal(
        find_cycle_members(edges_df).groupBy("graph", "ring").count(),
        [("ring", "0", 5001)],
    )


def test_cycle_detection_avoids_broadcast_with_many_cycles(spark, monkeypatch):
    plans = []

    def record_plan_and_checkpoint(df, **metrics):
        plans.append(get_query_plan(df))
        return Checkpoint(df, **metrics)

    monkeypatch.setattr(
        "keepstep.operators.graphs.Checkpoint", record_plan_and_checkpoint
    )
    edge_exprs = "string(id % 2) AS child", "string(1 - id % 2) AS parent"
    members_df = find_cycle_members(
        spark.range(40_000).selectExpr("id div 2 AS graph", *edge_exprs)
    )
    assert_rows_equal(members_df.groupBy("ring").count(), [("0", 40_000)])
    assert not any("Broadcast" in plan for plan in [*plans, get_query_plan(members_df)])


def test_upstream_nodes_report_shortest_path_length(spark, any_join_strategy):
    edges = [(n, (n + 1) % 20) for n in range(20)] + [
        (3, 11),
        (3, 11),
        (30, 30),
        (40, 0),
        (41, 42),
    ]
    expected = [
        (node, *entry)
        for node in dict(edges)
        for entry in compute_distances(edges, node).items()
    ]
    assert_rows_equal(
        find_upstream_nodes(create_df(spark, "node int, upstream int", *edges)),
        expected,
    )
