from rxloom.operators import graphs
from rxloom.plans.organizations import jobs
from tests.support import to_sorted_tuples


def edge_rows(child_type, *pairs, **extra_fields):
    return [
        {"child_id": c, "parent_id": p, "child_type": child_type, **extra_fields}
        for c, p in pairs
    ]


def organization_rows(*ids):
    return [{"entity_id": i, "entity_type": 2, "parent_id": i + 100} for i in ids]


def test_sale_is_attributed_to_buyer_or_its_primary_affiliations(spark, tables):
    data_dir = tables(
        staged_sales=[
            {"entity_id": entity_id, "entity_type": entity_type}
            for entity_id, entity_type in [
                (10, 2),
                (10, None),
                (10, 1),
                (1, 1),
                (2, 3),
                (None, 2),
            ]
        ],
        org_edges=[
            *edge_rows("Prescriber", (1, 10), (1, 11), (2, 99), primary_flag="y"),
            *edge_rows("Prescriber", (2, 10), primary_flag="N"),
        ],
        entity_master=organization_rows(10, 11),
    )
    attributed_sales = jobs.sales_org_attribution(spark, data_dir)
    assert to_sorted_tuples(
        attributed_sales, "row_id", "organization_id", "parent_id"
    ) == [
        (1, 10, 110),
        (2, 10, 110),
        (3, None, None),
        (4, 10, 110),
        (4, 11, 111),
        (5, None, None),
        (6, None, None),
    ]


def test_parent_override_takes_precedence_without_duplicating_sales(spark, tables):
    data_dir = tables(
        staged_sales=[{"entity_id": 1, "qty": 5}],
        outlet_xref=[{"entity_id": outlet} for outlet in (1, 2, 3, 4)],
        org_edges=[
            *edge_rows("Outlet", (1, 10), (2, 11), (2, 10), (3, 99)),
            *edge_rows("Outlet", (1, 11), (1, 11), (1, 9), override_flag=1),
        ],
        entity_master=organization_rows(10, 11),
    )
    selected_parents = jobs.outlet_single_parent(spark, data_dir)
    assert to_sorted_tuples(selected_parents) == [
        (1, 11, 2, 5),
        (2, 10, 2, 0),
        (3, 3, 0, 0),
    ]
    rollup = jobs.outlet_rollup(spark, data_dir, one_parent=True)
    assert to_sorted_tuples(rollup, "outlet_entity_id", "entity_id") == [
        (1, 11),
        (2, 10),
        (3, 3),
        (4, 4),
    ]


def test_subtree_sales_are_not_double_counted_in_diamonds_or_cycles(spark, tables):
    diamond = [(1, 2), (1, 3), (2, 4), (3, 4)]
    cycle = [(4, 5), (5, 4), (6, 6)]
    data_dir = tables(
        org_edges=edge_rows(None, *diamond, *cycle) + edge_rows("Prescriber", (7, 4)),
        staged_sales=[
            {"entity_id": e, "qty": q} for e, q in [(1, 1), (4, 10), (7, 100)]
        ],
    )
    assert to_sorted_tuples(jobs.org_subtree_sales(spark, data_dir)) == [
        (2, 2, 0, 1, 1),
        (3, 2, 0, 1, 1),
        (4, 5, 10, 11, 2),
        (5, 5, 0, 11, 2),
        (6, 1, 0, 0, 0),
    ]


def test_entities_are_linked_only_by_shared_identifier_within_a_feed(spark, tables):
    identifiers = [(3, 1, "a"), (2, 1, "A "), (2, 2, "b"), (1, 2, "b")]
    identifiers += [(4, 2, "a"), (4, 1, ""), (5, 1, "")]
    xref = [
        dict(zip(("entity_id", "feed_id", "provider_identifier"), row))
        for row in identifiers
    ]
    clusters = jobs.outlet_identity_clusters(spark, tables(outlet_xref=xref))
    assert to_sorted_tuples(clusters) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_cyclic_edges_report_shortest_cycle_length(spark, tables):
    overlapping_cycles = [(1, 2), (2, 1), (2, 3), (3, 1), (3, 1)]
    separate_cycles = [(5, 6), (6, 5), (6, 6)]
    hierarchy = edge_rows(
        "Ward",
        *overlapping_cycles,
        *separate_cycles,
        (0, 1),
        (3, 4),
        (4, 5),
        (6, 7),
        (9, 9),
    )
    assert to_sorted_tuples(jobs.org_cycles(spark, tables(org_edges=hierarchy))) == [
        (1, 2, 2),
        (2, 1, 2),
        (2, 3, 3),
        (3, 1, 3),
        (5, 6, 2),
        (6, 5, 2),
        (6, 6, 1),
        (9, 9, 1),
    ]


def test_cycle_detection_avoids_transitive_closure_on_long_chain(
    spark, tables, monkeypatch
):
    def materialize_and_count(df):
        materialized = original_materialize(df)
        row_counts.append(materialized.count())
        return materialized

    original_materialize = graphs.materialize
    row_counts = []
    monkeypatch.setattr(graphs, "materialize", materialize_and_count)
    chain = edge_rows("Ward", *((n, n + 1) for n in range(1_000)))
    assert not to_sorted_tuples(jobs.org_cycles(spark, tables(org_edges=chain)))
    assert sum(row_counts) < 20_000


def test_every_tier_sums_to_total_sales_after_fan_out(spark, tables):
    buyers = [(10, 2), (10, 2), (1, 1), (None, 2)]
    data_dir = tables(
        staged_sales=[
            {
                "entity_id": entity_id,
                "entity_type": entity_type,
                "transaction_date": "01-01",
                "qty": 5,
            }
            for entity_id, entity_type in buyers
        ],
        org_edges=edge_rows("Prescriber", (1, 10), (1, 11), primary_flag="Y"),
        entity_master=organization_rows(10, 11),
    )
    columns = ("tier", "parent_id", "organization_id", "row_count", "qty", "buyers")
    assert to_sorted_tuples(jobs.org_tier_totals(spark, data_dir), *columns) == [
        ("grandparent", None, None, 5, 25, 2),
        ("organization", None, None, 1, 5, 0),
        ("organization", 110, 10, 3, 15, 2),
        ("organization", 111, 11, 1, 5, 1),
        ("parent", None, None, 1, 5, 0),
        ("parent", 110, None, 3, 15, 2),
        ("parent", 111, None, 1, 5, 1),
        ("total", None, None, 5, 25, 2),
    ]


def test_reports_tiers_that_conflict_with_edges(spark, tables):
    hierarchy = edge_rows("Ward", (1, 101), (101, 7), (2, 8), (3, 3))
    data_dir = tables(org_edges=hierarchy, entity_master=organization_rows(1, 2, 3))
    assert to_sorted_tuples(jobs.org_tier_conflicts(spark, data_dir)) == [
        (1, "grandparent", None, "tier_missing"),
        (2, "parent", 102, "other_parent"),
        (3, "parent", 103, "no_edge"),
    ]
