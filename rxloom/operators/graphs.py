"""Graph reachability algorithms whose iteration count is logarithmic in the graph's depth.

Each iteration is materialized to a work table, which keeps query plans small and limits
recomputation after an executor failure to part of one iteration. All algorithms run to convergence.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.operators.joins import lookup_join
from rxloom.sources.scratch import drop_work_table, keeping_only_result, materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every other reachable ``target``.

    ``edges`` is directed, has ``source`` and ``target`` columns, and may contain duplicates and
    cycles. Each iteration doubles the distance up to which all shortest paths are known, by
    extending paths of exactly that length with another known path.
    """
    paths = edges.filter("source <> target").selectExpr(
        "source", "target", "1 AS distance"
    )
    paths = paths.distinct()
    max_hops = 1
    while True:
        frontier = paths.filter(F.col("distance") == max_hops).selectExpr(
            "source", "target AS via"
        )
        suffixes = paths.selectExpr(
            "source AS via", "target", f"distance + {max_hops} AS distance"
        )
        extended = (
            lookup_join(frontier, suffixes, "via", "inner")
            .filter("source <> target")
            .drop("via")
        )
        candidates = paths.unionByName(extended).groupBy("source", "target")
        prev_paths = paths
        paths = materialize(candidates.agg(F.min("distance").alias("distance")))
        if max_hops > 1:
            drop_work_table(prev_paths)
        max_hops *= 2
        if paths.filter(F.col("distance") == max_hops).isEmpty():
            return paths


@keeping_only_result
def cyclic_core(edges: DataFrame) -> DataFrame:
    """Return the edges between nodes that lie on a cycle or on a path between two cycles.

    Only these nodes have incoming and outgoing walks of every length. Each iteration doubles the
    walk length and prunes the other nodes. Only walks of exactly that length are kept, so a tree
    or chain has at most one per node.
    """
    walks = materialize(edges.select("source", "target").distinct())
    node_count = None
    while True:
        internal_nodes = materialize(
            walks.select("source").intersect(walks.select("target"))
        )
        prev_count = node_count
        node_count = internal_nodes.count()
        if node_count in (0, prev_count):
            return _filter_edges_by_nodes(edges, internal_nodes)
        pruned_walks = _filter_edges_by_nodes(walks, internal_nodes).toDF(
            "source", "via"
        )
        extended = lookup_join(
            pruned_walks, pruned_walks.toDF("via", "target"), "via", "inner"
        )
        prev_walks = walks
        walks = materialize(extended.drop("via").distinct())
        drop_work_table(prev_walks)
        drop_work_table(internal_nodes)


@keeping_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a ``component``, the ID of a representative member.

    ``edges`` has integer ``source`` and ``target`` columns; direction and self-loops are ignored.
    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each iteration merges every node into its lowest-ranked neighbour, which
    shrinks any graph by a constant factor in expectation.
    """
    edges = materialize(_to_undirected(edges))
    mappings = []
    for seed in count():
        mappings.append(_find_min_neighbours(edges, seed))
        for endpoint in ("source", "target"):
            joined = lookup_join(
                edges,
                mappings[-1].withColumnRenamed("node", endpoint),
                endpoint,
                "inner",
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(_to_undirected(edges))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = lookup_join(mapping, final_labels, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _filter_edges_by_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = lookup_join(edges, nodes.toDF(endpoint), endpoint, "left_semi")
    return edges


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoint_exprs = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return edges.filter("source <> target").selectExpr(*endpoint_exprs).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    Seed 0 ranks by ID, which contracts a star centred on its lowest node in one step. Other seeds
    permute the integers, so ranks have no ties and the result is deterministic.
    """
    rank = (f"xxhash64({seed}, {{}})" if seed else "{}").format
    candidates = edges.selectExpr(
        "explode(array(source, target)) AS node",
        f"if({rank('source')} < {rank('target')}, source, target) AS choice",
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(choice, {rank('choice')}) AS component")
    )
