"""Dependency graph algorithms: topological levels, cycle detection and transitive closure.

Edges have the columns `graph`, `child` and `parent`, and never span graphs. Graphs of any size are processed with
iterative joins, checkpointing after each iteration. Each iteration doubles the distance covered along a chain or
cycle, and the state size is bounded by the number of nodes and edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from keepstep.checkpoints import Checkpoint
from keepstep.frames import union_all
from keepstep.operators.joins import join_skewed

_NODE_KEY = ["graph", "node"]


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(
        "graph", explode(array("child", "parent")).alias("node")
    ).distinct()


def _contract_paths(edges: DataFrame) -> Checkpoint:
    """Compute level bounds: `node` is at least `steps` levels after `parent`, or after level 0 if `parent` is null.

    Each iteration replaces a bound on a parent that has at most one remaining parent with that parent's own bounds.
    This trims nodes whose level is known and halves every chain. On convergence, only nodes in or downstream of a
    cycle still have parents.
    """
    edge_bounds = (
        edges.filter("child <> parent")
        .selectExpr("graph", "child AS node", "parent", "1L AS steps")
        .distinct()
    )
    bounds = Checkpoint(
        edge_bounds.union(_get_nodes(edges).selectExpr("*", "NULL", "0L")),
        trimmed=count("parent"),
    )
    while bounds.measures["trimmed"]:
        has_parent = col("parent").isNotNull()
        summary = bounds.rows.groupBy("graph", col("node").alias("via")).agg(
            count("parent").alias("parents"),
            F.max("parent").alias("beyond"),
            F.max(when(has_parent, col("steps"))).alias("to_beyond"),
            F.max(when(~has_parent, col("steps"))).alias("to_start"),
        )
        unresolved = bounds.rows.filter(has_parent).withColumnRenamed("parent", "via")
        contractible = summary.filter("parents <= 1")
        joined = join_skewed(
            unresolved,
            contractible,
            ["graph", "via"],
            ["node"],
            "left",
            table_bytes=2 * bounds.size,
        )
        contracted = joined.selectExpr(
            *_NODE_KEY,
            """stack(2, if(parents IS NULL, via, beyond), steps + coalesce(to_beyond, 0),
                        NULL, steps + to_start) AS (parent, steps)""",
            "parents = 0 AS is_trimmed",
        )
        max_bounds = (
            bounds.rows.filter(~has_parent)
            .selectExpr(*_NODE_KEY, "parent", "steps", "false AS is_trimmed")
            .union(contracted)
            .groupBy(*_NODE_KEY, "parent")
            # In a cycle, `steps` doubles indefinitely. The value is meaningless there, so cap it to avoid overflow.
            .agg(
                least(F.max("steps"), lit(2**61)).alias("steps"),
                F.max("is_trimmed").alias("is_trimmed"),
            )
        )
        with bounds:
            bounds = Checkpoint(
                max_bounds, trimmed=least(count_if("is_trimmed"), count("parent"))
            )
    return bounds


def compute_topological_levels(edges: DataFrame) -> DataFrame:
    """Return each `node` with its number of `parents` (excluding self-loops) and its topological level, `wave`.

    The level is 0 for root nodes, otherwise the highest parent level plus one. It is null in or downstream of a cycle.
    """
    level = when(count("parent") == 0, F.max("steps")).cast("int").alias("wave")
    levels = _contract_paths(edges).rows.groupBy(_NODE_KEY).agg(level)
    parent_counts = (
        edges.filter("child <> parent")
        .distinct()
        .groupBy("graph", col("child").alias("node"))
        .count()
    )
    return levels.join(parent_counts, _NODE_KEY, "left").select(
        *_NODE_KEY, coalesce("count", lit(0)).alias("parents"), "wave"
    )


def _add_reversed_graphs(edges: DataFrame) -> DataFrame:
    """Return two copies of each graph: the original and one with its edges reversed."""
    upstream_edges = edges.selectExpr(
        "struct(graph AS whole, true AS upward) AS graph", "child", "parent"
    )
    return upstream_edges.union(
        edges.selectExpr("struct(graph AS whole, false AS upward)", "parent", "child")
    )


def _filter_edges_within_groups(
    edges: DataFrame, nodes: Checkpoint, *group_cols: str
) -> DataFrame:
    """Return the edges whose endpoints are both in `nodes` and match on `group_cols`."""
    child_nodes, parent_nodes = (
        nodes.rows.withColumnRenamed("node", endpoint)
        for endpoint in ("child", "parent")
    )
    child_matches = join_skewed(
        edges, child_nodes, ["graph", "child"], ["parent"], table_bytes=nodes.size
    )
    return join_skewed(
        child_matches,
        parent_nodes,
        ["graph", "parent"],
        ["child"],
        table_bytes=nodes.size,
        keys_from=edges,
        also_on=group_cols,
    )


def _trim_acyclic_nodes(edges: DataFrame) -> Checkpoint:
    """Return the edges between nodes that have a cycle both upstream and downstream."""
    with _contract_paths(_add_reversed_graphs(edges)) as bounds:
        unresolved = bounds.rows.filter("parent IS NOT NULL").groupBy(
            col("graph.whole").alias("whole"), "node"
        )
        directions = unresolved.agg(
            (F.min("graph.upward") != F.max("graph.upward")).alias("on_both")
        )
        with Checkpoint(
            directions.filter("on_both").selectExpr("whole AS graph", "node")
        ) as candidate_nodes:
            return Checkpoint(_filter_edges_within_groups(edges, candidate_nodes))


def _propagate_labels(edges: DataFrame) -> Checkpoint:
    """Label each node with the lowest-hash node reachable upstream (`above`) and downstream (`below`).

    Each node takes the minimum over its own label, its parents' labels and its label's label (pointer jumping).
    """
    all_edges = _add_reversed_graphs(edges)
    initial_label = struct(xxhash64("node").alias("rank"), "node")
    state = Checkpoint(
        _get_nodes(all_edges).withColumn("label", initial_label), changed=count("*")
    )
    while state.measures["changed"]:
        message_edges = all_edges.union(
            state.rows.select("graph", "node", "label.node")
        )
        parent_labels = state.rows.selectExpr("graph", "node AS parent", "label")
        messages = join_skewed(
            message_edges,
            parent_labels,
            ["graph", "parent"],
            ["child"],
            table_bytes=state.size,
        )
        min_labels = (
            state.rows.selectExpr(*_NODE_KEY, "label", "label AS former")
            .union(messages.selectExpr("graph", "child", "label", "NULL"))
            .groupBy(_NODE_KEY)
            .agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("former")).alias("is_new"),
            )
        )
        with state:
            state = Checkpoint(min_labels, changed=count_if("is_new"))
    with state:
        by_node = state.rows.select("graph.*", "node", "label").groupBy(
            col("whole").alias("graph"), "node"
        )
        label_aggs = [
            expr("max_by(label.node, upward) AS above"),
            expr("min_by(label.node, upward) AS below"),
        ]
        return Checkpoint(by_node.agg(*label_aggs))


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return each `node` in a cycle with its `ring`: the smallest node in its strongly connected component.

    After trimming, a node whose upstream and downstream labels match is in the same component as that label, and the
    component is removed. Nodes with different labels cannot share a cycle, so the edges between them are dropped too,
    and the process repeats on the remaining edges.
    """
    member_dfs = [
        edges.filter("child = parent").selectExpr(
            "graph", "child AS node", "NULL AS label"
        )
    ]
    remaining = edges.filter("child <> parent")
    is_unresolved = col("above") != col("below")
    while True:
        with _trim_acyclic_nodes(remaining) as core:
            if not core.count:
                break
            with _propagate_labels(core.rows) as labels:
                same_label_edges = Checkpoint(
                    _filter_edges_within_groups(core.rows, labels, "above", "below"),
                    left=count_if(is_unresolved),
                )
        member_dfs.append(
            same_label_edges.rows.filter(~is_unresolved).selectExpr(
                "graph", "child AS node", "above AS label"
            )
        )
        if not same_label_edges.measures["left"]:
            break
        remaining = same_label_edges.rows.filter(is_unresolved).select(
            "graph", "child", "parent"
        )
    members = Checkpoint(
        union_all(member_dfs)
        .groupBy(_NODE_KEY)
        .agg(coalesce(F.max("label"), "node").alias("label"))
    )
    component_ids = members.rows.groupBy("graph", "label").agg(
        F.min("node").alias("ring")
    )
    joined = join_skewed(
        members.rows,
        component_ids,
        ["graph", "label"],
        ["node"],
        table_bytes=members.size,
    )
    return joined.select(*_NODE_KEY, "ring")


def find_upstream_nodes(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of (`node`, `upstream`) edges, with the minimum `hops` for each pair.

    Each iteration extends only the longest paths found so far by all known paths, doubling the search depth.
    """
    max_hops = 1
    paths = Checkpoint(
        edges.distinct().withColumn("hops", lit(max_hops)), longest=F.max("hops")
    )
    while paths.measures["longest"] == max_hops:
        frontier = paths.rows.filter(col("hops") == max_hops).select(
            "node", col("upstream").alias("via")
        )
        suffixes = paths.rows.withColumnRenamed("node", "via")
        joined = join_skewed(
            frontier, suffixes, ["via"], ["node"], table_bytes=paths.size
        )
        extended_paths = joined.select(
            "node", "upstream", (col("hops") + max_hops).alias("hops")
        )
        shortest_paths = (
            paths.rows.unionByName(extended_paths)
            .groupBy("node", "upstream")
            .agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2
        with paths:
            paths = Checkpoint(shortest_paths, longest=F.max("hops"))
    return paths.rows
