"""Connected components of a graph whose nodes are 64-bit ids.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): every node merges into the neighbour with the lowest hash, which shrinks the graph
by a constant fraction per iteration, regardless of its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rooftally.operators.skew import lookup, get_max_group_rows
from rooftally.runtime import materialize, materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given (``node``, ``other``) edges.

    The component id is its smallest node id. Self-loops are ignored. Once the contracted graph
    is known to be small enough, it is labelled in a single task.
    """
    max_task_edges = get_max_group_rows(edges.sparkSession)
    leader_maps = []
    edges, edge_count = materialize_with_metric(_normalize_edges(edges), count("*"))
    while edge_count > max_task_edges:
        leader_map = materialize(_choose_leaders(edges, seed=len(leader_maps)))
        leader_maps.append(leader_map)
        half_relabelled = materialize(_relabel_and_swap(edges, leader_map))
        contracted = _normalize_edges(_relabel_and_swap(half_relabelled, leader_map))
        edges, edge_count = materialize_with_metric(contracted, count("*"))

    labels = edges.coalesce(1).mapInArrow(
        _label_small_graph, "node long, component long"
    )
    for leader_map in reversed(leader_maps):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = lookup(leader_map, leader_labels, ["leader"], "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    labels = materialize(labels)
    if not leader_maps:
        return labels
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    with_min_node = lookup(labels, min_nodes, ["component"])
    return materialize(with_min_node.select("node", col("smallest").alias("component")))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node != other")
        .select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's ``leader``: whichever of itself and its neighbours has the lowest hash."""

    def hash_node(name: str):
        return xxhash64(lit(seed), name)

    min_hash_node = when(hash_node("node") < hash_node("other"), col("node")).otherwise(
        col("other")
    )
    candidates = edges.select(
        min_hash_node.alias("offer"), array("node", "other").alias("ends")
    )
    return (
        candidates.select(explode("ends").alias("node"), "offer")
        .groupBy("node")
        .agg(min_by("offer", hash_node("offer")).alias("leader"))
    )


def _relabel_and_swap(edges: DataFrame, leader_map: DataFrame) -> DataFrame:
    """Replace each edge's ``node`` with its leader and swap endpoints; apply twice for both."""
    return lookup(edges, leader_map, ["node"]).select(
        col("other").alias("node"), col("leader").alias("other")
    )


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoint_indices = np.unique(
        np.concatenate(edges.columns), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*roots), np.minimum(*roots))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
