"""Tests for joining ring points to bands defined in degrees."""

from rxloom.operators.bands import (
    join_points_to_bands,
    generate_ring_grid,
    generate_ring_points,
    with_bands,
)
from tests.support import executed_plan, create_df, to_sorted_tuples

POINT_COLUMNS = ("chart", "code", "radius", "step", "degrees", "x", "y")


def test_grid_joined_to_bands_matches_generated_ring_points(spark):
    # Elevenths and thirds put boundaries exactly on steps, at angles a double cannot represent.
    weights = {
        "elevenths": [1, 3, 0, 7],
        "thirds": [10**9] * 3,
        "whole": [5],
        "empty": [0],
    }
    rows = [
        (chart, code, n) for chart, ns in weights.items() for code, n in enumerate(ns)
    ]
    bands_df = with_bands(
        create_df(spark, "chart string, code int, n long", rows), ["chart"], "code", "n"
    )
    joined_df = join_points_to_bands(
        generate_ring_grid(bands_df.select("chart").distinct()), bands_df, ["chart"]
    )
    assert to_sorted_tuples(joined_df, *POINT_COLUMNS) == to_sorted_tuples(
        generate_ring_points(bands_df), *POINT_COLUMNS
    )


def test_shared_bands_support_overlaps_gaps_and_wraparound(spark):
    band_rows = [
        ("red", 300, 45),
        ("tan", 45, 90),
        ("blue", 80, 100),
        ("gray", None, 360),
    ]
    bands_df = create_df(
        spark, "color string, start_degrees int, end_degrees int", band_rows
    )
    angles = [None, 0.0, 45.0, 90.0, 180.0, 300.0, 360.0]
    points_df = create_df(
        spark, "radius int, degrees double", [(2, angle) for angle in angles]
    )
    joined_df = join_points_to_bands(points_df, bands_df, how="left")
    assert to_sorted_tuples(joined_df, "degrees", "color", "x", "y") == [
        (None, None, None, None),
        (0, "red", 2, 0),
        (45, "red", 1.414214, 1.414214),
        (45, "tan", 1.414214, 1.414214),
        (90, "blue", 0, 2),
        (90, "tan", 0, 2),
        (180, None, -2, 0),
        (300, "red", 1, -1.732051),
        (360, "red", 2, 0),
    ]
    assert "NestedLoop" not in executed_plan(joined_df)
