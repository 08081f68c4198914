"""Tests for convex hulls, map frames, boundary decoding and winner regions."""

import random
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotgrid.operators.frames import convex_hull, hull_centroid
from ballotgrid.plans.ingest.geometry import decode_topology
from ballotgrid.plans.maps.places import map_frames, winner_regions
from ballotgrid.plans.results.governor import governor_manifest
from tests.builders import (
    make_boundary_document,
    place,
    make_square_topology,
    make_tally_rows,
)
from tests.support import (
    ROUNDING_TOLERANCE,
    assert_same_rows,
    query_reference_rows,
    values,
)


def compute_convex_hull(points: Iterable[tuple]) -> list[tuple]:
    """Return the convex hull vertices, using the gift wrapping algorithm with exact arithmetic."""
    points = sorted({(Fraction(x), Fraction(y)) for x, y in points})
    hull = points[:1]
    while True:
        (ax, ay), (bx, by) = hull[-1], hull[-1]
        for cx, cy in points:
            cross = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
            if cross < 0 or (
                cross == 0 and abs(cx - ax) + abs(cy - ay) > abs(bx - ax) + abs(by - ay)
            ):
                bx, by = cx, cy
        if (bx, by) == hull[0]:
            return hull
        hull.append((bx, by))


def compute_hull_centroid(points: Iterable[tuple]) -> dict[str, float]:
    """Return the centroid of the convex hull, using fan triangulation."""
    hull = np.array(compute_convex_hull(points))
    centroid = hull.sum(axis=0) / len(hull)
    if len(hull) > 2:
        b, c = hull[1:-1] - hull[0], hull[2:] - hull[0]
        areas = b[:, 0] * c[:, 1] - b[:, 1] * c[:, 0]
        centroid = hull[0] + areas @ (b + c) / 3 / areas.sum()
    return {"centre_x": float(centroid[0]), "centre_y": float(centroid[1])}


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=2, max_size=30)
)
def test_merged_partial_hulls_equal_full_hull(grid_points):
    points = np.array(grid_points) * 0.1 - 65
    merged = convex_hull(
        np.vstack([convex_hull(points[::2]), convex_hull(points[1::2])])
    )
    assert list(map(tuple, merged.tolist())) == compute_convex_hull(points)


def test_centroid_uses_convex_hull_instead_of_point_mean(spark):
    point_sets = {
        "area": [(0, 0), (6, 0), (3, 3), (0, 3), (1, 1)],
        "line": [(0, 0), (1, 0), (4, 0)],
        "point": [(2, 5)] * 2,
    }
    rows = [
        (name, float(x), float(y))
        for name, points in point_sets.items()
        for x, y in points
    ]
    centroids_df = hull_centroid(
        spark.createDataFrame(rows, "name string, x double, y double"), ["name"]
    )
    assert values(centroids_df) == [
        ("area", 2.33333, 1.33333),
        ("line", 2, 0),
        ("point", 2, 5),
    ]


def test_map_frames(spark, election):
    points = {
        row["site"]: (row["x"], row["y"])
        for row in query_reference_rows("points", election)
    }
    points_by_area = defaultdict(list)
    for site in query_reference_rows("site_counts", election):
        if (site["round_no"], site["contest"]) == (1, "gobernador") and site[
            "site"
        ] in points:
            for level, code_col in (
                ("department", "dept"),
                ("province", "province"),
                ("municipality", "municipality"),
            ):
                points_by_area[level, site[code_col]].append(points[site["site"]])
    expected = [
        {"area_level": level, "area_code": code, "sites": len(area_points)}
        | dict(
            zip(
                ["min_x", "min_y", "max_x", "max_y"],
                [*np.min(area_points, axis=0), *np.max(area_points, axis=0)],
            )
        )
        | compute_hull_centroid(area_points)
        for (level, code), area_points in points_by_area.items()
    ]
    assert_same_rows(
        map_frames(spark, election), expected, tolerance=ROUNDING_TOLERANCE
    )


def test_topology_arcs_are_delta_decoded_reversed_and_concatenated(spark, tables):
    topology = {
        "transform": {"scale": [0.5, 0.5], "translate": [-65, -15]},
        "arcs": [[[0, 0], [2, 0], [0, 2]], [[0, 0], [0, 2], [2, 0]]],
        "objects": {
            "z": {"geometries": [{"type": "Polygon", "arcs": [[0, -2]]}]},
            "a": {"geometries": []},
        },
    }
    ring = values(
        decode_topology(spark, tables(base_docs=[make_boundary_document(topology)])),
        "point_no",
        "x",
        "y",
    )
    assert [position[1:] for position in ring] == [
        (-65, -15),
        (-64, -15),
        (-64, -14),
        (-65, -14),
        (-65, -15),
    ]


def test_winner_regions_span_long_adjacency_chains(spark, tables):
    codes = [f"{dept}01{section:02}" for dept in "28" for section in range(1, 100)]
    random.Random(0).shuffle(codes)
    stations = [place(i, f"{i}.1", code) for i, code in enumerate(codes)]
    tallies = [
        row
        for station in stations
        for row in make_tally_rows(
            station, {"A": 2, "B": 3 if station["station"] == 150 else 1}
        )
    ]
    data_dir = tables(
        turnout=stations,
        tallies=tallies,
        base_docs=[make_boundary_document(make_square_topology(codes))],
    )
    regions = set(
        values(
            winner_regions(spark, data_dir),
            "winner",
            "region_code",
            "region_size",
            "region_votes",
        )
    )
    assert regions == {
        ("A", min(codes[:150]), 150, 300),
        ("B", codes[150], 1, 3),
        ("A", min(codes[151:]), 47, 94),
    }
