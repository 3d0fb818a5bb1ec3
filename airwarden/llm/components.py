"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwarden.llm.rows import GROUP_SIZE_COLUMN, salted_join_groups
from airwarden.sources.files import Scratch, materialize

EDGE_SCHEMA = "high bigint, low bigint"

_MAX_BUFFERED_EDGES = 1_000_000


class SpanningForest:
    """Buffers edges within a task and compacts them to the minimum needed to preserve connectivity."""

    def __init__(self) -> None:
        self._links = [np.empty((2, 0), np.int64)]
        self._limit = _MAX_BUFFERED_EDGES
        self.size = 0

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        if len(src):
            self._links.append(np.stack([src, dst]))
            self.size += len(src)
        if self.size > self._limit:
            self.stars()
            self._limit = self.size + _MAX_BUFFERED_EDGES

    def stars(self) -> np.ndarray:
        """Compact each component into a star rooted at its smallest node.

        Returns a two-row array: the non-root nodes and their corresponding roots.
        """
        nodes, endpoint_indices = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        src, dst = endpoint_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (needs_union := parent[src] != parent[dst]).any():
            src = parent[src[needs_union]]
            dst = parent[dst[needs_union]]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        is_leaf = nodes != nodes[parent]
        self._links, self.size = [
            np.stack([nodes[is_leaf], nodes[parent[is_leaf]]])
        ], int(is_leaf.sum())
        return self._links[0]

    def to_batch(self) -> pa.RecordBatch:
        return pa.record_batch(list(self.stars()), names=["high", "low"])


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component_id``, the minimum ``least_id`` in its connected component.

    Each row of ``edges`` connects a node ``high`` to a smaller node ``low``. The result is materialized and includes a
    ``root`` column that identifies the component even when ids are null or duplicated.
    """
    with Scratch() as iteration_scratch, Scratch() as scratch:
        edges = iteration_scratch.advance(edges)
        while not _is_star_forest(edges):
            edges = iteration_scratch.advance(
                _small_star(_large_star(edges)).mapInArrow(
                    _contract_partition, EDGE_SCHEMA
                )
            )
        nodes_with_root = nodes.join(
            edges.select(F.col("high").alias("node"), F.col("low").alias("root")),
            "node",
            "left",
        )
        nodes_with_root = scratch.materialize(
            nodes_with_root.withColumn("root", F.coalesce("root", "node"))
        )
        components = nodes_with_root.groupBy("root").agg(
            F.min("least_id").alias("component_id"), F.count("*").alias("nodes")
        )
        multi_node_components = scratch.materialize(
            components.where(F.col("nodes") > 1).withColumnRenamed(
                "nodes", GROUP_SIZE_COLUMN
            )
        )
        labelled_df = salted_join_groups(
            nodes_with_root.withColumnRenamed(GROUP_SIZE_COLUMN, "own_rows"),
            multi_node_components,
            "root",
            F.col("node"),
            "left",
        )
        labelled_df = labelled_df.drop(GROUP_SIZE_COLUMN).withColumnRenamed(
            "own_rows", GROUP_SIZE_COLUMN
        )
        return materialize(
            labelled_df.withColumn(
                "component_id", F.coalesce("component_id", "least_id")
            )
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf (one edge, to a smaller node) or a root (only edges from larger nodes)."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.where("is_high = 1 AND links > 1").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each ``high`` node.

    The result is rebalanced because Spark only optimizes a skewed join when both sides come directly from a shuffle.
    """
    return edges.groupBy("high").agg(F.min("low").alias("least")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = edges.join(
        _find_min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    leaf = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return edges.join(_find_min_neighbours(edges), "high").select(
        leaf.alias("high"), F.col("least").alias("low")
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the partition's local subgraph into stars to reduce the number of global iterations."""
    forest = SpanningForest()
    for batch in batches:
        forest.add(batch["high"].to_numpy(), batch["low"].to_numpy())
        if forest.size > _MAX_BUFFERED_EDGES // 2:
            yield forest.to_batch()
            forest = SpanningForest()
    yield forest.to_batch()
