from math import inf, nan

import numpy as np
import pytest

from rxloom.llm import embedding_duplicates as search_module
from rxloom.llm.embedding_duplicates import CollisionSearch, embedding_duplicates
from tests.llm.support import connected_components, with_conflicting_columns
from tests.support import create_df, to_sorted_tuples


def table(spark, rows, element_type: str = "float"):
    schema = f"vec_id long, embedding array<{element_type}>, label int"
    return with_conflicting_columns(create_df(spark, schema, rows))


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("cell_rows", [5, 40, 1_024])
def test_link_counts_and_components_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(1)
    centroids = normalize(rng.standard_normal((120, 32)))
    # A third of the vectors cluster around one centroid, many near the similarity threshold.
    cluster_ids = np.concatenate([np.zeros(130, int), rng.integers(120, size=250)])
    vectors = (centroids[cluster_ids] + 0.026 * rng.standard_normal((380, 32))).astype(
        np.float32
    )
    vectors = np.concatenate([vectors, vectors[:15], 3 * vectors[:5]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)

    unit_vectors = normalize(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result_df = embedding_duplicates(
        table(spark, rows), CollisionSearch(cell_rows=cell_rows)
    )
    assert to_sorted_tuples(result_df) == [
        (n, adjacency[n].sum(), min_id, min_id == n) for n, min_id in components.items()
    ]


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    anchors = normalize(rng.standard_normal((1_000, 64)))
    orthogonal = rng.standard_normal(anchors.shape)
    orthogonal = normalize(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([[0.980001], [0.979999]], 500, axis=0)
    vectors = np.concatenate(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    search = CollisionSearch(recall=0.9, cell_rows=200)
    link_counts = np.array(
        to_sorted_tuples(embedding_duplicates(table(spark, rows, "double"), search))
    )[:, 1]
    assert link_counts[:500].mean() >= 0.9
    assert not link_counts[500:1_000].any()


def test_dense_cluster_is_tiled_once_without_embeddings(spark):
    rng = np.random.default_rng(3)
    search = CollisionSearch()
    vectors = rng.standard_normal(16) + 1e-4 * rng.standard_normal((5_000, 16))
    embeddings_df = table(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    sketches_df = search_module._compute_vector_sketches(
        embeddings_df.select("vec_id", "embedding", "label"), search
    )
    tiles_df = search_module._assign_tiles(sketches_df, search.slice_rows())
    assert tiles_df.count() == 3 * 5_000 and "embedding" not in tiles_df.columns
    assert to_sorted_tuples(
        embedding_duplicates(embeddings_df).groupBy("n_links", "component_id").count()
    ) == [(4_999, 0, 5_000)]


def test_invalid_rows_are_unlinked_and_duplicate_ids_count_once(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, -inf]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    expected_singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [(n, [1.0, 2.0], 1) for n in (30, 30, 31, None)]
    rows += [(32, [1e300, 2e300], 1), (33, [1e-300, 2e-300], 1)]
    expected_duplicates = [(n, 3, 30, n == 30) for n in (30, 31, 32, 33)]
    assert (
        to_sorted_tuples(embedding_duplicates(table(spark, rows, "double")))
        == expected_singletons + expected_duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert not to_sorted_tuples(embedding_duplicates(table(spark, [])))
