"""Segment buyers by product mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.numbers import safe_divide, total
from rxloom.operators.joins import broadcast_if_small, lookup_join
from rxloom.operators.ordering import with_row_number
from rxloom.sources.scratch import materialize

SEGMENTS = 6


def segment_buyers(
    sales: DataFrame, segments: int = SEGMENTS, seed: int = 1
) -> DataFrame:
    """Cluster buyers with k-means on each product's share of their purchases.

    Returns each buyer's total ``qty``, ``segment``, and ``squared_distance`` from the segment's
    centroid.
    """
    # The window runs after aggregation, so it sees one row per product regardless of sales volume.
    shares = materialize(
        sales.filter(not_null("entity_id", "product_id") & (F.col("qty") > 0))
        .groupBy("entity_id", "product_id")
        .agg(total("qty").alias("product_qty"))
        .withColumn("qty", F.sum("product_qty").over(Window.partitionBy("entity_id")))
        .select(
            "entity_id",
            "qty",
            "product_id",
            safe_divide("product_qty", "qty").alias("share"),
        )
    )
    assignments = _fill_empty_segments(
        _assign_clusters(shares, segments, seed), segments
    )
    segmented_shares = shares.join(
        assignments.select("entity_id", "segment"), "entity_id"
    )

    share_sums = segmented_shares.groupBy("segment", "product_id").agg(
        F.sum("share").alias("share_sum")
    )
    segment_window = Window.partitionBy("segment")
    # Each buyer's shares sum to 1, so a segment's shares sum to its buyer count.
    buyer_count = F.round(F.sum("share_sum").over(segment_window))
    centroids = share_sums.withColumn("centre", F.col("share_sum") / buyer_count)
    centroids = centroids.withColumn(
        "centre_norm", F.sum(F.pow("centre", 2)).over(segment_window)
    )
    # Unpurchased products contribute their squared centroid value, which centre_norm includes.
    distance_expr = "greatest(max(centre_norm) + sum(share * (share - 2 * centre)), 0)"
    return (
        lookup_join(
            segmented_shares,
            broadcast_if_small(centroids),
            ["segment", "product_id"],
            "inner",
        )
        .groupBy("entity_id", "qty", "segment")
        .agg(F.expr(f"{distance_expr} AS squared_distance"))
    )


def _assign_clusters(shares: DataFrame, segments: int, seed: int) -> DataFrame:
    """Run k-means and return each buyer's ``segment`` and ``profile`` hash."""
    profiles = _build_feature_vectors(shares)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    # The row solver suits sparse vectors and handles having fewer profiles than segments.
    k_means = KMeans(
        k=segments, seed=seed, tol=1e-3, solver="row", predictionCol="segment"
    )
    return materialize(k_means.fit(profiles).transform(profiles).drop("features"))


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Encode each buyer's shares as a sparse ``features`` vector with one dimension per product."""
    products = with_row_number(
        shares.select("product_id").distinct(), ["product_id"], "number"
    )
    # MLlib has no column function for building sparse vectors, but it can read their struct format.
    sparse_vector_expr = f"""named_struct(
        'type', 0Y, 'size', {products.count()}, 'indices', entries.axis, 'values', entries.share
    )"""
    profiles = (
        lookup_join(shares, products, "product_id")
        .repartition("entity_id")
        .groupBy("entity_id")
        .agg(
            *expressions(
                "sort_array(collect_list(struct(int(number - 1) AS axis, share))) AS entries",
                "bit_xor(xxhash64(product_id, share)) AS profile",
            )
        )
        .selectExpr("entity_id", "profile", f"{sparse_vector_expr} AS features")
        # Seeded k-means initialization is only reproducible with a fixed row order.
        .sortWithinPartitions("entity_id")
    )
    return materialize(
        profiles, profiles.drop("features").schema.add("features", VectorUDT())
    )


def _fill_empty_segments(assignments: DataFrame, segments: int) -> DataFrame:
    """Reassign one profile to each empty segment where possible, without emptying another."""
    reserved_profiles = dict(
        assignments.groupBy("segment").agg(F.min("profile")).collect()
    )
    empty_segments = [
        segment for segment in range(segments) if segment not in reserved_profiles
    ]
    if not empty_segments:
        return assignments
    candidates = (
        assignments.filter(~F.col("profile").isin(*reserved_profiles.values()))
        .select("profile")
        .distinct()
    )
    reassignments = zip(
        candidates.orderBy("profile").limit(len(empty_segments)).collect(),
        empty_segments,
    )
    overrides = (
        F.when(F.col("profile") == row.profile, segment)
        for row, segment in reassignments
    )
    return assignments.withColumn("segment", F.coalesce(*overrides, "segment"))
