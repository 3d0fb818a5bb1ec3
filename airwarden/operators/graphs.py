"""Reachability and connected components for graphs with arbitrarily long paths."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwarden.operators.sequences import SLICE, Sequences
from airwarden.sources.files import Scratch, materialize


def find_reachable_nodes(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes``, where ``links`` maps each ``node`` to its only ``next``.

    The graph must be acyclic. Each iteration self-joins the edges to double their hop distance (pointer jumping).
    """
    reached = start_nodes
    with Scratch() as scratch:
        while True:
            links = scratch.advance(links)
            new_nodes = materialize(
                links.join(reached, "node", "left_semi").select(
                    F.col("next").alias("node")
                )
            )
            if new_nodes.isEmpty():
                return reached
            reached = reached.union(new_nodes)
            links = (
                links.toDF("node", "halfway")
                .join(links.toDF("halfway", "next"), "halfway")
                .select("node", "next")
            )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, the smallest node ID connected to it.

    Edges never cross a ``region`` boundary, and those with a similar ``position`` tend to share nodes. Each region is
    range-partitioned by position into slices, and each slice is contracted in its own task. Nodes shared by several
    slices connect the local components into a much smaller graph, which is solved recursively.
    """
    sequences = Sequences.of(materialize(links), ["region"], ["position", "a", "b"])
    local_components = sequences.rows.groupBy(sequences.bundle()).applyInPandas(
        _contract_edges, "region bigint, position bigint, node bigint, component bigint"
    )
    if not sequences.is_cut:
        return local_components.select("node", "component")

    local_components = materialize(local_components)
    min_components = local_components.groupBy("node").agg(F.min("component").alias("a"))
    cross_slice_edges = (
        local_components.join(min_components, "node")
        .where(F.col("component") != F.col("a"))
        .groupBy("region", "a", F.col("component").alias("b"))
        .agg(F.min("position").alias("position"))
    )
    merged = connected_components(cross_slice_edges).withColumnRenamed("node", "a")
    return min_components.join(merged, "a", "left").select(
        "node", F.coalesce("component", "a").alias("component")
    )


def _contract_edges(links: pd.DataFrame) -> pd.DataFrame:
    """Run vectorized union-find: attach each root to its smallest neighbour and compress paths until convergence."""
    nodes, first_seen, endpoints = np.unique(
        links[["a", "b"]].to_numpy(), return_index=True, return_inverse=True
    )
    a, b = endpoints.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    first_edges = links.iloc[first_seen // 2]
    return pd.DataFrame(
        {
            "region": first_edges["region"].to_numpy(),
            "position": first_edges[SLICE].to_numpy(),
            "node": nodes,
            "component": nodes[root],
        }
    )
