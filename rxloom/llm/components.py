"""Connected components using union-find on bounded batches of edges."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.operators.joins import lookup_join
from rxloom.sources.scratch import drop_work_table, materialize

EDGES_PER_TASK = 1_000_000


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each of ``size`` nodes by ``(left, right)`` edges."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids in the edges and the smallest id in each node's component."""
    node_ids, node_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    return node_ids, node_ids[union_find(len(node_ids), *np.split(node_indices, 2))]


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest id reachable from it.

    ``edges`` has ``source`` and ``target`` id columns and may contain duplicates and self-loops.
    In each iteration, tasks reduce their edges to spanning forests. A node in multiple trees
    connects their roots, and those edges are the next iteration's input. Edges are partitioned by
    a hashed endpoint, though adaptive query execution may split skewed partitions. Each iteration
    is materialized to a work table.
    """
    edges = materialize(edges.select("source", "target").filter("source <> target"))
    roots_by_iteration = []
    for seed in count():
        partition_key = F.least(
            F.xxhash64(F.lit(seed), "source"), F.xxhash64(F.lit(seed), "target")
        )
        partitioned = (
            edges.withColumn("end", partition_key).hint("rebalance", "end").drop("end")
        )
        partitioned = partitioned.coalesce(ceil(edges.count() / edges_per_task) or 1)
        build_forests = partial(_build_spanning_forests, limit=edges_per_task)
        trees = materialize(
            partitioned.mapInArrow(build_forests, "node long, root long")
        )
        drop_work_table(edges)
        is_shared = (F.min("root") != F.max("root")).alias("is_shared")
        roots = trees.groupBy("node").agg(F.min("root").alias("component"), is_shared)
        roots = materialize(roots)
        roots_by_iteration.append(roots.drop("is_shared"))
        if roots.filter("is_shared").isEmpty():
            break
        root_edges = lookup_join(trees, roots.filter("is_shared"), "node", "inner")
        root_edges = root_edges.selectExpr("root AS source", "component AS target")
        edges = materialize(root_edges.filter("source <> target").distinct())
        drop_work_table(trees)

    labels = roots_by_iteration.pop()
    for roots in reversed(roots_by_iteration):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = lookup_join(roots, final_labels, "component")
        labels = labels.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    for first_batch in batches:
        buffered, size = [first_batch], len(first_batch)
        while size < limit and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            size += len(batch)
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        yield pa.record_batch(
            list(compute_spanning_edges(*endpoints)), names=["node", "root"]
        )
