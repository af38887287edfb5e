"""Cluster near-duplicate embeddings by cosine similarity using collision-counting LSH.

Similar unit vectors stay close under almost any random projection, while dissimilar ones rarely
do. Vectors are sorted along many projections, and a collision is counted whenever one falls in a
window centred on another. Exact cosine similarity is computed only for pairs with enough collisions
(Huang, Feng, Zhang, Fang and Ng, "Query-aware locality-sensitive hashing", 2015).

A window covers a fixed fraction of a projection, so counting across a whole label would be
quadratic. Each label is therefore partitioned into buckets (cells) by random hyperplanes, with
enough hash tables (layouts) that a similar pair almost certainly shares a cell. Only ids and
one-byte projections are shuffled to the cells; full vectors are joined in for candidate pairs.
The unit of work is a tile: one or two slices of a cell.

Clusters of near-duplicates would cause skew in every layout. An oversized cell in the first layout
is therefore searched once and its members are excluded from the other layouts. Vectors that would
have shared a cell with them in those layouts are replicated to the oversized cell instead.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import acos, ceil, comb, erf, log, pi, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.llm import arrays
from rxloom.llm.components import find_connected_components, union_find
from rxloom.llm.corpus import deduplicate_by_id, stored
from rxloom.operators.joins import broadcast_if_small, lookup_join
from rxloom.sources.scratch import keeping_only_result, materialize

# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
WINDOW_DEVIATIONS = 2.0

# Quantization steps per window half-width. Rounding projections down can only add collisions.
_STEPS_PER_REACH = 10

_CELL = ("group", "layout", "cell")
_TILE = (*_CELL, "low", "high")
_IS_COMPARABLE = """label IS NOT NULL
    AND forall(embedding, x -> abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0)"""


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search settings and the derived parameters needed to reach the target recall.

    ``recall`` is the probability of finding a pair whose cosine similarity equals ``threshold``;
    it is higher for closer pairs. The false-negative budget is split evenly between bucketing and
    collision counting.
    """

    threshold: float = 0.98
    recall: float = 0.99999
    lines: int = 32
    cell_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold and the recall must lie strictly between 0 and 1"
            )

    def half_window(self) -> float:
        return WINDOW_DEVIATIONS * sqrt(2 - 2 * self.threshold)

    def collisions_needed(self) -> int:
        """Return the highest collision count threshold that meets the target recall."""
        p_hit = erf(WINDOW_DEVIATIONS / sqrt(2))
        p_miss = 0.0
        for count in range(self.lines):
            p_miss += (
                comb(self.lines, count)
                * p_hit**count
                * (1 - p_hit) ** (self.lines - count)
            )
            if p_miss > (1 - self.recall) / 2:
                return count
        return self.lines

    def layouts(self, n_planes: int) -> int:
        """Return the number of layouts of ``n_planes`` hyperplanes needed for the target recall."""
        p_separated = 1 - (1 - acos(self.threshold) / pi) ** n_planes
        return ceil(log((1 - self.recall) / 2) / log(p_separated)) if n_planes else 1

    def slice_rows(self) -> int:
        """Return the target slice size. Cells with more rows are oversized and are split."""
        return 2 * self.cell_rows

    def describe(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each vector with its ``digest``, ``cells`` (one per layout) and ``sketch``."""
        for batch in batches:
            shapes = np.column_stack(
                [batch["embedding"].value_lengths(), batch["planes"]]
            )
            for dim, n_planes in np.unique(shapes, axis=0).tolist():
                rows = batch.filter((shapes == (dim, n_planes)).all(axis=1))
                vectors, rng = _normalize_vectors(
                    rows["embedding"]
                ), np.random.default_rng(self.seed)
                projections = vectors @ rng.standard_normal((dim, self.lines))
                quantized = np.floor(
                    projections * _STEPS_PER_REACH / self.half_window()
                )
                normals = rng.standard_normal((self.layouts(n_planes), dim, n_planes))
                bits = 2 ** np.arange(n_planes, dtype=np.int32)
                cells = np.column_stack(
                    [(vectors @ layout > 0) @ bits for layout in normals]
                )
                offsets = np.arange(len(rows) + 1)
                sketches = quantized.clip(-128, 127).astype(np.int8).tobytes()
                yield pa.record_batch(
                    {
                        "vec_id": rows["vec_id"],
                        "group": rows["group"],
                        "digest": pa.array(
                            map(xxhash.xxh3_128_digest, vectors), pa.binary()
                        ),
                        "cells": arrays.unflatten_lists(
                            cells.ravel(), offsets * len(normals)
                        ),
                        "sketch": arrays.unflatten_bytes(
                            sketches, offsets * self.lines
                        ).cast(pa.binary()),
                    }
                )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that belong to at least one candidate pair."""
        queries, targets, is_candidate = self._candidates(tile)
        return tile.take(
            np.union1d(
                queries[is_candidate.any(axis=1)], targets[is_candidate.any(axis=0)]
            )
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidates; return each linked node's link count and union-find root."""
        vectors = _normalize_vectors(tile["embedding"])
        ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        queries, targets, is_candidate = self._candidates(tile)
        is_linked = is_candidate & (
            vectors[queries] @ vectors[targets].T >= self.threshold
        )
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[queries] += is_linked @ copies[targets]
        link_counts[targets] += copies[queries] @ is_linked
        left, right = np.nonzero(is_linked)
        roots = ids[union_find(len(tile), queries[left], targets[right])]
        return pa.table({"source": ids, "target": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    def _candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of a tile's two slices and a mask of their candidate pairs."""
        low, high = (tile[name][0].as_py() for name in ("low", "high"))
        queries, targets = (
            np.flatnonzero(tile["slice"].to_numpy() == n) for n in (low, high)
        )
        data, _ = arrays.flatten_bytes(tile["sketch"].combine_chunks())
        sketches = np.frombuffer(data, np.int8).reshape(len(tile), -1).astype(np.int16)
        is_candidate = (
            self._collisions(sketches[queries], sketches[targets])
            >= self.collisions_needed()
        )
        # Count each pair only in the first layout where it shares a cell.
        for cells in arrays.flatten_lists(tile["earlier"])[0].reshape(len(tile), -1).T:
            is_candidate &= cells[queries, None] != cells[targets]
        return (
            queries,
            targets,
            np.triu(is_candidate, 1) if low == high else is_candidate,
        )

    def _collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """For each pair, count the projections where the target falls in the query's window."""
        rank_dtype = np.min_scalar_type(2 * len(targets))
        counts = np.zeros((len(queries), len(targets)), np.min_scalar_type(self.lines))
        for centres, points in zip(queries.T, targets.T):
            order = np.argsort(points, kind="stable")
            starts = np.searchsorted(points[order], centres - _STEPS_PER_REACH, "left")
            stops = np.searchsorted(points[order], centres + _STEPS_PER_REACH, "right")
            # Unsigned ranks before the window wrap around, so one comparison checks both bounds.
            rank_offsets = (
                np.argsort(order).astype(rank_dtype)
                - starts.astype(rank_dtype)[:, None]
            )
            counts += rank_offsets < (stops - starts).astype(rank_dtype)[:, None]
        return counts


@stored
def embedding_duplicates(
    embeddings: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity, in
    double precision, meets the threshold. Each connected component is identified by its smallest
    id, and that vector is kept. Exact duplicates are searched once and count as linked to each other.

    Rows are never linked if the label is null, or the vector is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different dimensions are never linked to each other.
    Rows with a null id are dropped, duplicate ids resolve to the greatest row, extra columns are
    ignored, and empty input returns an empty result.
    """
    rows = deduplicate_by_id(
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding", "label")
    )
    sketches = _compute_vector_sketches(rows.filter(_IS_COMPARABLE), search)
    representatives = sketches.filter("node = vec_id").drop("vec_id")

    tiles = _assign_tiles(representatives, search.slice_rows())
    candidates = tiles.groupBy(*_TILE).applyInArrow(
        lambda tile: search.screen(tile), tiles.schema
    )
    vectors = rows.selectExpr("vec_id AS node", "embedding")
    candidates_by_tile = vectors.join(
        materialize(candidates).hint("merge"), "node"
    ).groupBy(*_TILE)
    schema = "source long, target long, links long"
    edges = materialize(
        candidates_by_tile.applyInArrow(lambda tile: search.link(tile), schema)
    )
    link_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked_nodes = link_counts.join(find_connected_components(edges), "node")

    exact_duplicates = sketches.filter("copies > 1").select("vec_id", "node", "copies")
    node_mapping = rows.select("vec_id").join(exact_duplicates, "vec_id", "left")
    node_mapping = node_mapping.withColumn("node", F.coalesce("node", "vec_id"))
    component = F.coalesce("component", "node")
    return lookup_join(node_mapping, linked_nodes, "node").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


@keeping_only_result
def _compute_vector_sketches(rows: DataFrame, search: CollisionSearch) -> DataFrame:
    """Compute each vector's cells and sketch, and group identical normalized vectors.

    ``node`` is the smallest id in a duplicate group and ``copies`` is the group's size.
    """
    with_size = rows.withColumn("size", F.size("embedding"))
    n_planes = F.greatest(
        F.ceil(F.log2(F.count("*") / search.cell_rows)), F.lit(0)
    ).alias("planes")
    groups = materialize(
        with_size.groupBy("label", "size").agg(F.min("vec_id").alias("group"), n_planes)
    )
    with_group = lookup_join(with_size, groups, ["label", "size"], "inner").drop(
        "label", "size"
    )
    schema = "vec_id long, group long, digest binary, cells array<int>, sketch binary"
    sketches = materialize(
        with_group.mapInArrow(lambda batches: search.describe(batches), schema)
    )
    digest_groups = sketches.groupBy("group", "digest")
    digest_groups = digest_groups.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        sketches, digest_groups.filter("copies > 1"), ["group", "digest"]
    ).drop("digest")
    return joined.withColumn("node", F.coalesce("node", "vec_id")).fillna({"copies": 1})


def _assign_tiles(sketches: DataFrame, slice_rows: int) -> DataFrame:
    """Replicate each sketch to its tiles, along with its cells in ``earlier`` layouts."""
    sketches = sketches.withColumn("home", F.col("cells")[0])
    oversized_cells = (
        sketches.groupBy("group", "home").count().filter(F.col("count") > slice_rows)
    )
    oversized_cells = broadcast_if_small(
        oversized_cells.selectExpr("group", "home", "home AS crowd")
    )
    sketches = lookup_join(sketches, oversized_cells, ["group", "home"])
    entries = sketches.select("*", F.posexplode("cells").alias("layout", "cell"))

    oversized_lookup = entries.filter("crowd IS NOT NULL").select(
        *_CELL, F.col("crowd").alias("host")
    )
    overlaps = lookup_join(
        entries, broadcast_if_small(oversized_lookup.distinct()), _CELL, "inner"
    )
    # When two oversized cells overlap, replicate in one direction only to avoid duplicate pairs.
    replica_keys = (
        overlaps.filter("crowd IS NULL OR crowd > host")
        .select("node", "host")
        .distinct()
    )
    replicas = sketches.join(replica_keys, "node").withColumnRenamed("host", "cell")
    replicas = replicas.withColumns({"layout": F.lit(0), "is_visitor": F.lit(True)})
    members = entries.filter("crowd IS NULL OR layout = 0").withColumn(
        "is_visitor", F.lit(False)
    )
    entries = members.unionByName(replicas)

    slice_counts = entries.groupBy(*_CELL).agg(
        F.ceil(F.count_if(~F.col("is_visitor")) / slice_rows).alias("slices"),
        F.ceil(F.count_if("is_visitor") / slice_rows).alias("further"),
    )
    return (
        lookup_join(entries, materialize(slice_counts), _CELL, "inner")
        .selectExpr(
            "*",
            """if(is_visitor, slices + pmod(xxhash64(node), further), pmod(xxhash64(node), slices))
                AS slice""",
            "explode(sequence(0, slices + if(is_visitor, 0, further) - 1)) AS other",
        )
        .selectExpr(
            *_CELL,
            "least(slice, other) AS low",
            "greatest(slice, other) AS high",
            "slice",
            "node",
            "copies",
            "sketch",
            "slice(cells, 1, layout) AS earlier",
        )
    )


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, scaling first to avoid overflow and underflow."""
    vectors = (
        arrays.flatten_lists(embeddings)[0]
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
