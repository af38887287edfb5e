import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxloom.operators import joins, sequences
from rxloom.operators.bands import generate_ring_points, with_bands
from rxloom.operators.graphs import connected_components, shortest_paths
from rxloom.operators.intervals import sum_by_period, with_run_number
from rxloom.operators.joins import broadcast_if_small, lookup_join, with_match_flag
from rxloom.operators.ordering import with_row_number, with_running_total
from tests.support import (
    assert_same_rows,
    day,
    executed_plan,
    create_df,
    to_sorted_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_skewed_df(spark, rows: int):
    """Create a DataFrame with distinct IDs where a third of the rows have key 0."""
    return spark.range(0, rows, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id div 7) AS key", "xxhash64(id) AS id", "id % 5 AS value"
    )


def apply_in_key_order(rows, **functions):
    return sequences.apply_ordered_windows(
        rows, ["key"], ["id"], lambda df, add_windows: add_windows(df, **functions)
    )


def test_lookup_join_matches_standard_join(spark):
    df = create_df(spark, "k int, a int", [(0, 1), (1, 2), (1, 3), (2, 4), (None, 5)])
    lookup = create_df(spark, "k int, b int", [(1, 10), (1, 11), (None, 12), (3, 13)])
    for how in ("left", "inner", "left_semi", "left_anti"):
        assert_same_rows(lookup_join(df, lookup, "k", how), df.join(lookup, "k", how))
    flags = to_sorted_tuples(
        with_match_flag(df, lookup.select("k"), "known"), "a", "known"
    )
    assert flags == [(1, False), (2, True), (3, True), (4, False), (5, False)]


def test_lookup_join_uses_skew_join_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = create_skewed_df(spark, 90_000)
    joined = lookup_join(df, df.groupBy("key").count(), "key")
    result = joined.groupBy("key").agg(F.max("id"), F.max("count"))
    result.toArrow()
    assert "skew=true" in executed_plan(result)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(50, True), (49, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", limit)
    joined = spark.range(100).join(broadcast_if_small(spark.range(50)), "id")
    assert joined.toArrow().num_rows == 50
    assert ("BroadcastHashJoin" in executed_plan(joined)) == is_broadcast


@pytest.mark.parametrize("hot_key_rows", [4, 100, 10_000])
def test_sliced_windows_match_standard_windows(spark, configure, hot_key_rows):
    configure({sequences.HOT_KEY_ROWS_SETTING: hot_key_rows})
    df = create_skewed_df(spark, 900)
    # The filter removes every row from some slices of the hot key.
    predicate = "value > 0 AND id NOT BETWEEN -4e18 AND 4e18"

    def transform(slice_df, add_windows):
        return add_windows(
            slice_df.filter(predicate),
            before=sequences.lag_struct("value"),
            after=sequences.lead_struct("value"),
            so_far=sequences.sum_before(F.col("value")),
            size=sequences.count_all(),
        )

    actual = sequences.apply_ordered_windows(df, ["key"], ["id"], transform)
    window = Window.partitionBy("key").orderBy("id")
    expected = df.filter(predicate).withColumns(
        {
            "before": F.lag(F.struct("value")).over(window),
            "after": F.lead(F.struct("value")).over(window),
            "so_far": F.sum("value").over(window) - F.col("value"),
            "size": F.count("*").over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(actual.select(*expected.columns), expected)


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure({sequences.HOT_KEY_ROWS_SETTING: 100, **NO_COALESCE_CONF})
    df = apply_in_key_order(
        create_skewed_df(spark, 9000), position=sequences.count_before()
    )
    rows = df.select("key", "position", F.spark_partition_id().alias("task")).collect()
    hot_rows = [row for row in rows if row.key == 0]
    assert sorted(row.position for row in hot_rows) == list(range(len(hot_rows)))
    assert len({row.task for row in hot_rows}) >= 3


def test_window_counts_are_exact_with_many_hot_keys(spark, configure):
    configure({sequences.HOT_KEY_ROWS_SETTING: 1})
    df = create_skewed_df(spark, 80_000)
    counts = apply_in_key_order(df, count=sequences.count_all())
    assert_same_rows(
        counts.select("key", "count").distinct(), df.groupBy("key").count()
    )


def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark, configure):
    configure(NO_COALESCE_CONF)
    df = create_skewed_df(spark, 3000).selectExpr("nullif(key % 9, 8) AS key", "value")
    expected = [
        (number, *row) for number, row in enumerate(to_sorted_tuples(df), start=1)
    ]
    for num_partitions in (1, 5):
        assert (
            to_sorted_tuples(
                with_row_number(df.repartition(num_partitions), ["key"], "n")
            )
            == expected
        )


def test_running_total_is_exact_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    df = spark.range(500).selectExpr(
        "id", "CAST(id * 0.0001 + 1e9 AS decimal(18,4)) AS x"
    )
    result = to_sorted_tuples(
        with_running_total(df, ["id"], "x", before="before", overall="overall")
    )
    running_total = Decimal(0)
    for _, value, preceding_total, _ in result:
        assert preceding_total == running_total
        running_total += value
    assert {row[-1] for row in result} == {running_total}


def test_adjacent_and_nested_intervals_form_one_run(spark):
    intervals = [
        ("01-01", "01-31"),
        ("01-05", "01-06"),
        ("02-01", "02-02"),
        ("02-04", "02-04"),
    ] * 2
    df = create_df(
        spark, "k int, a date, b date", [(1, day(a), day(b)) for a, b in intervals]
    )
    runs = to_sorted_tuples(with_run_number(df, ["k"], "a", "b", "run"), "a", "run")
    assert [run for _, run in runs] == [1] * 6 + [2] * 2


def test_sum_by_period_matches_brute_force(spark):
    rng = random.Random(1)
    starts = [rng.randrange(-5, 15) for _ in range(60)]
    intervals = [
        (
            rng.choice(["a", "b", None]),
            start,
            rng.choice([None, start, start + 1, start + 7]),
            x,
        )
        for x, start in enumerate(starts)
    ] + [("too late", 50, None, 1)]
    df = create_df(spark, "k string, from_period int, to_period int, x int", intervals)
    assert set(to_sorted_tuples(sum_by_period(df, ["k"], ["x"], 10))) == {
        (
            key,
            p,
            sum(
                x
                for k, a, b, x in intervals
                if k == key and a <= p and (b is None or p < b)
            ),
        )
        for key, *_ in intervals
        for p in range(10)
    }


def random_graph(seed: int) -> list[tuple[int, int]]:
    """Return edges for a shuffled 70-node chain, a star, a self-loop and a random cyclic graph."""
    rng = random.Random(seed)
    chain = rng.sample(range(100, 170), 70)
    star = [(leaf, 300) for leaf in range(200, 240)]
    random_edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(45)]
    return [*zip(chain, chain[1:]), *star, *star, *random_edges, (500, 500)]


def shortest_path_lengths(edges) -> dict[tuple[int, int], int]:
    distances = {}
    for source in {a for a, _ in edges}:
        visited, frontier, distance = {source}, {source}, 0
        while frontier := {b for a, b in edges if a in frontier} - visited:
            distance += 1
            visited |= frontier
            distances |= {(source, target): distance for target in frontier}
    return distances


def test_shortest_paths_match_breadth_first_search(spark):
    edges = random_graph(1)
    paths = shortest_paths(create_df(spark, "source long, target long", edges))
    assert to_sorted_tuples(paths) == sorted(
        (*pair, length) for pair, length in shortest_path_lengths(edges).items()
    )


def test_connected_components_match_undirected_reachability(spark):
    edges = random_graph(2)
    labels = dict(
        to_sorted_tuples(
            connected_components(create_df(spark, "source long, target long", edges))
        )
    )
    connected_pairs = {
        (a, b) for a in labels for b in labels if a != b and labels[a] == labels[b]
    }
    assert connected_pairs == set(
        shortest_path_lengths(edges + [(b, a) for a, b in edges])
    )


def build_ring_chart(spark, weights):
    shares = create_df(
        spark, "chart int, code int, n long", [(1, *item) for item in weights.items()]
    )
    return generate_ring_points(with_bands(shares, ["chart"], "code", "n"))


def test_ring_chart_allocates_435_points_proportionally(spark):
    points = build_ring_chart(spark, {0: 32, 2: 6, 3: 25})
    assert to_sorted_tuples(points.groupBy("code").count()) == [
        (0, 221),
        (2, 41),
        (3, 173),
    ]


def test_boundary_point_belongs_to_both_bands_and_narrow_band_may_be_empty(spark):
    boundary_points = build_ring_chart(spark, {0: 1, 1: 1}).filter(
        "radius = 5 AND degrees = 180"
    )
    assert to_sorted_tuples(boundary_points, "code", "x", "y") == [
        (0, -5.0, 0.0),
        (1, -5.0, 0.0),
    ]
    assert build_ring_chart(spark, {0: 1, 1: 1, 2: 10**6}).filter("code = 1").isEmpty()
