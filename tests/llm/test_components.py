import random

import pytest

from rxloom.llm.components import find_connected_components
from tests.llm.support import connected_components
from tests.support import create_df, to_sorted_tuples


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_labels_chain_star_and_random_components_with_min_id(
    spark, configure, links_per_task
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(300)]
    star = [(5_000, node) for node in range(1_000, 1_200)]
    random_graph = [
        (-rng.randrange(1, 300), -rng.randrange(1, 300)) for _ in range(200)
    ]
    edges = [
        edge for edge in chain + star + random_graph + chain[:5] if edge[0] != edge[1]
    ]
    edges_df = create_df(
        spark, "source long, target long", [*edges, (7_000, 7_000), (None, 1)]
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert (
        dict(to_sorted_tuples(find_connected_components(edges_df, links_per_task)))
        == expected
    )
