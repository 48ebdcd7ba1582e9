"""Depth-first ordering of reply trees of any width and depth.

An Euler tour enters and exits each node once. Each event's predecessor is derived from just the node's parent,
siblings and children, and pointer jumping then ranks all events in a logarithmic number of joins. No two events ever
point to the same event, so none of these joins is skewed, and no tree has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from keepstep.checkpoints import Checkpoint
from keepstep.llm.corpus import saved
from keepstep.operators.ordering import with_previous_row


def _euler_tour_event(node: Column, is_exit: Column) -> Column:
    return struct(node.alias("node"), is_exit.alias("leaves"))


def _build_euler_tour(edges: DataFrame) -> DataFrame:
    """Build each reply's enter and exit events, with their predecessor (`behind`) and `position` and `depth` deltas."""
    node = col("node")
    prev_sibling = col("previous.node")
    last_child = col("youngest")
    tie_breaker = shiftrightunsigned(xxhash64(node), 1)
    ordered = edges.withColumn(
        "order", node["time"].cast("decimal(18,0)") * 10**18 * 10 + tie_breaker
    )
    enter_events = with_previous_row(
        ordered.select("node", "parent", "order"), "parent", "order", ["node"]
    ).select(
        _euler_tour_event(node, lit(False)).alias("stop"),
        _euler_tour_event(
            coalesce(prev_sibling, "parent"), prev_sibling.isNotNull()
        ).alias("behind"),
        lit(1).cast("long").alias("position"),
        lit(1).cast("long").alias("depth"),
    )
    last_replies = (
        ordered.groupBy("parent").agg(max_by(node, "order")).toDF("node", "youngest")
    )
    exit_events = edges.join(last_replies, "node", "left").select(
        _euler_tour_event(node, lit(True)),
        _euler_tour_event(coalesce(last_child, node), last_child.isNotNull()),
        lit(0),
        lit(-1),
    )
    return enter_events.union(exit_events)


def compute_reply_order(edges: DataFrame) -> Checkpoint:
    """Return the edges with each `node`'s `root`, `depth` and preorder `position`.

    Each edge has a unique `node` and an earlier `parent`, both structs with a `time` field. Siblings are ordered by
    time with deterministic tie-breaking, each followed by its own replies. A root has position 0 and no output row.
    """
    pending_count = count_if(~col("at_root") & ~col("stop.leaves"))
    tour = saved(
        _build_euler_tour(edges).withColumn("at_root", lit(False)),
        pending=pending_count,
    )
    while tour.measures["pending"]:
        unresolved_events = tour.rows.filter(~col("at_root")).alias("own")
        updated_events = unresolved_events.join(
            tour.rows.alias("far"), col("own.behind") == col("far.stop"), "left"
        ).selectExpr(
            "own.stop",
            "coalesce(far.behind, own.behind)",
            "own.position + coalesce(far.position, 0)",
            "own.depth + coalesce(far.depth, 0)",
            "coalesce(far.at_root, true)",
        )
        with tour:
            tour = saved(
                tour.rows.filter("at_root").union(updated_events), pending=pending_count
            )
    with tour:
        node_positions = tour.rows.filter("NOT stop.leaves").selectExpr(
            "stop.node", "behind.node AS root", "depth", "position"
        )
        return saved(edges.join(node_positions, "node"))
