"""Connected components for distributed graphs and for small, task-local graphs."""

from contextlib import ExitStack
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, when

from keepstep.checkpoints import Checkpoint
from keepstep.llm.corpus import saved
from keepstep.operators.joins import look_up


def connected_components(edges: DataFrame) -> Checkpoint:
    """Given materialized (`node`, `other`) edges, map each `node` to its `root`, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. Each step only
    rewires one endpoint per edge, and neighbors are only ever aggregated, so components can be of any size.
    """
    node = col("node")
    neighbor = col("other")
    root = col("root")
    # In a star, a node has either no smaller neighbor or exactly one neighbor.
    is_converged = (
        (node < F.min(neighbor)) | (F.min(neighbor) == F.max(neighbor))
    ).alias("is_settled")
    current_edges = edges.select(node, neighbor).filter(node != neighbor)
    with ExitStack() as checkpoints:
        for is_large_star in cycle([True, False]):
            symmetric_edges = current_edges.union(current_edges.select(neighbor, node))
            roots_df = symmetric_edges.groupBy(node).agg(
                least(node, F.min(neighbor)).alias("root"), is_converged
            )
            roots = saved(roots_df, unsettled=count_if(~col("is_settled")))
            if not roots.measures["unsettled"]:
                return roots
            with roots, checkpoints.pop_all():
                directed_edges = symmetric_edges.filter(
                    neighbor > node if is_large_star else neighbor < node
                )
                edges_with_root = look_up(
                    directed_edges,
                    roots.rows,
                    ["node"],
                    ["other"],
                    table_bytes=roots.size,
                )
                rewired_edges = edges_with_root.select(
                    when(neighbor == root, node).otherwise(neighbor).alias("node"),
                    root.alias("other"),
                )
                current_edges = checkpoints.enter_context(saved(rewired_edges)).rows


def local_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        candidate_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (candidate_roots >= roots).all():
            return roots
        np.minimum.at(roots, roots.copy(), candidate_roots)
        while (roots[roots] != roots).any():
            roots = roots[roots]
