"""Point-in-polygon and overlap-area joins on hand-computed shapes."""

from __future__ import annotations

import random

import pytest

from siteatlas.functions.geometry import MULTIPOLYGON_DDL
from siteatlas.operators import spatial as S


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in [*pts, pts[0]]]


def box(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


FRAME = [box(0, 0, 4, 4), ring((1, 1), (1, 2), (2, 2), (2, 1))]


def layer(spark, key, rows):
    return spark.createDataFrame(rows, f"{key} string, geometry {MULTIPOLYGON_DDL}")


def points(spark, pts):
    return spark.createDataFrame(pts, "px double, py double")


@pytest.mark.parametrize("cell", [0.3, 1.0, 10.0])
def test_point_in_frame_with_hole(spark, cell):
    areas = layer(spark, "name", [("frame", [FRAME])])
    pts = points(spark, [(3.0, 3.0), (0.5, 1.0), (4.0, 2.0), (0.0, 0.0), (1.0, 1.5), (1.5, 1.5), (5.0, 1.0), (None, 1.0)])
    got = {(r.px, r.py): r.name for r in S.point_in_polygon_join(pts, "px", "py", areas, ["name"], cell_size=cell).collect()}
    assert got == {
        (3.0, 3.0): "frame",  # interior
        (0.5, 1.0): "frame",  # between shell and hole
        (4.0, 2.0): "frame",  # on a shell edge
        (0.0, 0.0): "frame",  # on a vertex
        (1.0, 1.5): "frame",  # on the hole's edge
        (1.5, 1.5): None,  # strictly inside the hole
        (5.0, 1.0): None,  # outside
        (None, 1.0): None,  # no coordinate
    }


def test_shared_border_gives_one_row_per_area(spark):
    areas = layer(spark, "name", [("a", [[box(0, 0, 2, 2)]]), ("b", [[box(2, 0, 4, 2)]])])
    pts = points(spark, [(2.0, 1.0), (2.0, 1.0), (1.0, 1.0), (9.0, 9.0)])
    rows = S.point_in_polygon_join(pts, "px", "py", areas, ["name"], cell_size=0.5).collect()
    assert sorted((r.px, r.name or "") for r in rows) == [
        (1.0, "a"), (2.0, "a"), (2.0, "a"), (2.0, "b"), (2.0, "b"), (9.0, "")
    ]


def test_shuffle_path_matches_broadcast_path(spark):
    rnd = random.Random(7)
    areas = layer(spark, "name", [("a", [[box(0, 0, 2, 2)], [box(3, 3, 4, 4)]]), ("b", [FRAME])])
    pts = points(spark, [(rnd.uniform(-1, 5), rnd.uniform(-1, 5)) for _ in range(300)] + [(2.0, 2.0)] * 20)
    small = S.point_in_polygon_join(pts, "px", "py", areas, ["name"], cell_size=0.7)
    want = sorted(map(tuple, small.collect()), key=repr)
    for hot in (1_000_000, 10):
        big = S.point_in_polygon_join(
            pts, "px", "py", areas, ["name"], cell_size=0.7, max_broadcast_cells=0, hot_cell_points=hot, salt_buckets=5
        )
        assert sorted(map(tuple, big.collect()), key=repr) == want
        plan = big._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert ("_lsalt" in plan) == (hot == 10)  # only the hot cell of the repeated point is salted


OVERLAPS = [
    ([[box(0, 0, 4, 4)]], [[box(3, 1, 6, 3)]], 2.0),
    ([[ring((0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4))]], [[box(0, 0, 2, 2)]], 3.0),  # L-shape
    ([FRAME], [[box(0, 0, 3, 3)]], 8.0),  # hole is not area
    ([[ring((0, 0), (4, 0), (0, 4))]], [[box(1, 1, 3, 3)]], 2.0),  # triangle
    ([[box(0, 0, 1, 1)], [box(2, 0, 3, 1)]], [[box(0, 0, 4, 4)]], 2.0),  # multipolygon
    ([[list(reversed(box(0, 0, 4, 4)))]], [[box(3, 1, 6, 3)]], 2.0),  # clockwise shell
]


@pytest.mark.parametrize("cell", [0.25, 1.0, 16.0])
def test_overlap_areas(spark, cell):
    left = layer(spark, "k", [(str(i), g) for i, (g, _, _) in enumerate(OVERLAPS)])
    right = layer(spark, "rk", [(f"r{i}", g) for i, (_, g, _) in enumerate(OVERLAPS)])
    got = {(r.k, r.rk): r.overlap_area for r in S.polygon_overlaps(left, ["k"], right, ["rk"], cell_size=cell).collect()}
    for i, (_, _, want) in enumerate(OVERLAPS):
        assert got[(str(i), f"r{i}")] == pytest.approx(want, abs=1e-9)


def test_overlap_is_symmetric_and_bounded(spark):
    rnd = random.Random(3)

    def star():
        # Vertices in angular order around the center, one radius each: a simple, star-shaped polygon.
        import math
        cx, cy = rnd.uniform(0, 3), rnd.uniform(0, 3)
        pts = []
        for i in range(9):
            a, r = i * 2 * math.pi / 9, rnd.uniform(0.5, 2)
            pts.append((cx + r * math.cos(a), cy + r * math.sin(a)))
        return [ring(*pts)]

    shapes = [(str(i), [star()]) for i in range(6)]
    a = layer(spark, "k", shapes)
    b = layer(spark, "rk", [("r" + k, g) for k, g in shapes])
    ab = {(r.k, r.rk[1:]): r.overlap_area for r in S.polygon_overlaps(a, ["k"], b, ["rk"], cell_size=0.4).collect()}
    areas = {r.k: r.area for r in S.polygon_areas(a, ["k"]).collect()}
    for (i, j), v in ab.items():
        assert v == pytest.approx(ab[(j, i)], abs=1e-9)
        assert v <= min(areas[i], areas[j]) + 1e-9
        if i == j:
            assert v == pytest.approx(areas[i], abs=1e-9)


def test_touching_polygons_do_not_match_and_ties_take_lowest_key(spark):
    left = layer(spark, "k", [("t", [[box(0, 0, 2, 2)]]), ("u", [[box(10, 10, 11, 11)]]), ("n", None)])
    right = layer(spark, "area", [("B", [[box(1, 0, 3, 2)]]), ("A", [[box(-1, 0, 1, 2)]]), ("C", [[box(0, 2, 2, 4)]])])
    got = {r.k: (r.area, r.overlap_fraction) for r in S.largest_overlap_join(left, ["k"], right, "area", cell_size=0.5).collect()}
    assert got == {"t": ("A", 0.5), "u": (None, 0.0), "n": (None, 0.0)}


def test_polygon_area_ignores_orientation(spark):
    df = layer(spark, "k", [("cw", [[list(reversed(box(0, 0, 2, 3)))]]), ("frame", [FRAME])])
    got = {r.k: r.area for r in S.polygon_areas(df, ["k"]).collect()}
    assert got == {"cw": 6.0, "frame": 15.0}


def test_many_part_multipolygon_counts_parity_per_part(spark):
    # 70 unit squares side by side in one feature, plus two overlapping parts
    # (numbers 0 and 69 both cover x in 0..1), so crossings must be kept per part.
    parts = [[box(2 * i, 0, 2 * i + 1, 1)] for i in range(69)] + [[box(0, 0, 1, 1)]]
    areas = layer(spark, "name", [("many", parts)])
    probe = [(0.5, 0.5), (2 * 66 + 0.5, 0.5), (1.5, 0.5), (2 * 68 + 1.0, 0.5), (200.0, 0.5)]
    pts = points(spark, probe)
    got = {(r.px, r.py): r.name for r in S.point_in_polygon_join(pts, "px", "py", areas, ["name"], cell_size=50.0).collect()}
    assert got == {(0.5, 0.5): "many", (132.5, 0.5): "many", (1.5, 0.5): None, (137.0, 0.5): "many", (200.0, 0.5): None}


def test_overlapping_parts_below_64_are_still_inside(spark):
    areas = layer(spark, "name", [("two", [[box(0, 0, 2, 2)], [box(1, 1, 3, 3)]])])
    pts = points(spark, [(1.5, 1.5), (0.5, 0.5), (2.5, 2.5), (2.5, 0.5)])
    got = {(r.px, r.py): r.name for r in S.point_in_polygon_join(pts, "px", "py", areas, ["name"], cell_size=0.25).collect()}
    assert got == {(1.5, 1.5): "two", (0.5, 0.5): "two", (2.5, 2.5): "two", (2.5, 0.5): None}


@pytest.mark.parametrize("cell", [0.3, 1.0, 10.0])
def test_bbox_cell_count_bounds_the_cell_index(spark, cell):
    areas = layer(spark, "name", [
        ("frame", [FRAME]),
        ("two", [[box(0, 0, 2, 2)], [box(5, 5, 7.5, 6)]]),
        ("none", None),
    ])
    bound = S.bbox_cell_count(areas, cell_size=cell)
    rows = S.polygon_cell_index(areas, ["name"], cell_size=cell).count()
    assert rows <= bound
    assert bound == sum(
        (int(y1 // cell) - int(y0 // cell) + 1) * (int(x1 // cell) - int(x0 // cell) + 1)
        for x0, y0, x1, y1 in [(0, 0, 4, 4), (0, 0, 7.5, 6)]
    )


def test_cells_no_edge_reaches_carry_no_edges(spark):
    areas = layer(spark, "name", [("big", [[box(0, 0, 10, 10)]]), ("frame", [FRAME])])
    index = S.polygon_cell_index(areas, ["name"], cell_size=1.0).collect()
    big = [r for r in index if r.name == "big"]
    clear = [r for r in big if r._cell_inside]
    assert len(big) == 121 and len(clear) == 81  # an 11 x 11 grid; its inner 9 x 9 cells meet no edge
    assert all(r._cell_edges == [] for r in clear)
    hole = [r for r in index if r.name == "frame" and (r._cell_r, r._cell_c) == (1, 1)]
    assert hole and not hole[0]._cell_inside  # the hole's edges reach this cell
    pts = points(spark, [(5.5, 5.5), (0.0, 3.0), (10.0, 10.0), (10.5, 5.0), (1.5, 1.5), (3.5, 3.5)])
    got = sorted((r.px, r.py, r.name or "") for r in S.point_in_polygon_join(pts, "px", "py", areas, ["name"], cell_size=1.0).collect())
    assert got == [
        (0.0, 3.0, "big"), (0.0, 3.0, "frame"), (1.5, 1.5, "big"), (3.5, 3.5, "big"), (3.5, 3.5, "frame"),
        (5.5, 5.5, "big"), (10.0, 10.0, "big"), (10.5, 5.0, ""),
    ]


def test_cell_index_edge_bound_and_large_index_path(spark):
    areas = layer(spark, "name", [("frame", [FRAME]), ("two", [[box(0, 0, 2, 2)], [box(5, 5, 7.5, 6)]])])
    cells, edges = S.bbox_cell_bounds(areas, cell_size=0.5)
    index = S.polygon_cell_index(areas, ["name"], cell_size=0.5).collect()
    assert len(index) <= cells and sum(len(r._cell_edges) for r in index) <= edges
    pts = points(spark, [(1.5, 1.5), (0.5, 0.5), (6.0, 5.5), (9.0, 9.0)])
    small = S.point_in_polygon_join(pts, "px", "py", areas, ["name"], cell_size=0.5)
    large = S.point_in_polygon_join(pts, "px", "py", areas, ["name"], cell_size=0.5, max_broadcast_edges=1)
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, large.collect()), key=repr)


def test_a_tiny_overlap_counts_and_a_touch_does_not(spark):
    large = layer(spark, "big", [("land", [[box(-90, 40, -86, 44)]])])
    small = layer(spark, "place", [
        ("inside", [[box(-88, 42, -87.99995, 42.00005)]]), ("touching", [[box(-86, 41, -85.9, 41.1)]]),
        ("corner", [[box(-86, 44, -85, 45)]])])
    rows = S.overlap_fractions(large, ["big"], small, ["place"]).collect()
    assert [r.place for r in rows] == ["inside"]
    assert rows[0].overlap_area == pytest.approx(2.5e-9, rel=1e-4)


def coast(cx, cy, radius, corners, rnd):
    """A closed, ragged outline around a center; every vertex lies on a grid of 1/16 degree."""
    import math
    out = []
    for i in range(corners):
        a, r = 2 * math.pi * i / corners, radius * rnd.uniform(0.85, 1.0)
        out.append((round((cx + r * math.cos(a)) * 16) / 16, round((cy + r * math.sin(a)) * 16) / 16))
    return ring(*out)


def is_inside(x, y, polygons):
    """Even-odd rule over the rings of each part; points on an edge are inside."""
    found = False
    for part in polygons:
        odd = False
        for r in part:
            for a, b in zip(r, r[1:]):
                side = (b["x"] - a["x"]) * (y - a["y"]) - (b["y"] - a["y"]) * (x - a["x"])
                if side == 0 and min(a["x"], b["x"]) <= x <= max(a["x"], b["x"]) and min(a["y"], b["y"]) <= y <= max(a["y"], b["y"]):
                    return True
                if (a["y"] > y) != (b["y"] > y) and (side > 0) == (b["y"] > a["y"]):
                    odd = not odd
        found = found or odd
    return found


@pytest.mark.parametrize("limits", [{}, {"max_broadcast_cells": 20_000}, {"max_broadcast_cells": 0, "hot_cell_points": 3}])
def test_a_continent_among_small_areas_equals_brute_force(spark, limits):
    rnd = random.Random(11)
    shapes = {"continent": [[coast(0, 0, 20, 1500, rnd), coast(3, 2, 4, 60, rnd)], [coast(30, 0, 2, 40, rnd)]]}
    shapes |= {f"town{i}": [[coast(rnd.uniform(-15, 15), rnd.uniform(-15, 15), 0.6, 12, rnd)]] for i in range(15)}
    # Random places, places on the vertices' grid, vertices themselves and centers of cells.
    pts = [(rnd.uniform(-22, 33), rnd.uniform(-22, 22)) for _ in range(400)]
    pts += [(rnd.randint(-320, 320) / 16, rnd.randint(-320, 320) / 16) for _ in range(300)]
    pts += [(v["x"], v["y"]) for name in shapes for v in shapes[name][0][0][:20]]
    pts += [(v["x"] + 1 / 16, v["y"]) for v in shapes["continent"][0][0][::10]]
    areas = layer(spark, "name", list(shapes.items()))
    joined = S.point_in_polygon_join(points(spark, pts), "px", "py", areas, ["name"], cell_size=1 / 8, **limits)
    want = []
    for x, y in pts:
        want += [(x, y, name) for name in shapes if is_inside(x, y, shapes[name])] or [(x, y, "")]
    assert sorted((r.px, r.py, r.name or "") for r in joined.collect()) == sorted(want)


def test_only_border_cells_hold_edges_and_wide_cells_fill_the_rest(spark):
    areas = layer(spark, "name", [("land", [[box(0.5, 0.5, 400.5, 40.5)]])])
    single = S.polygon_cell_index(areas, ["name"], cell_size=1.0).collect()
    wide = S.polygon_cell_index(areas, ["name"], cell_size=1.0, levels=S.WIDE_LEVELS).collect()
    assert len(single) == 401 * 41 and len(wide) < 2500
    assert all((len(r._cell_edges) > 0) == (not r._cell_inside) for r in wide)
    covered = [(r._cell_r, c) for r in wide for c in range(r._cell_c * 8**r._cell_level, (r._cell_c + 1) * 8**r._cell_level)]
    assert sorted(covered) == sorted((r._cell_r, r._cell_c) for r in single)


def test_a_large_polygon_meets_only_the_small_ones_of_a_slab(spark):
    land = layer(spark, "big", [("land", [[box(0, 0, 64, 8)]])])
    plots = layer(spark, "plot", [(f"{i}-{j}", [[box(i + 0.25, j + 0.25, i + 0.75, j + 0.5)]]) for i in range(64) for j in range(8)])
    rows = S.polygon_overlaps(land, ["big"], plots, ["plot"], cell_size=1.0, slab_width=1.0).collect()
    assert len(rows) == 512 and all(r.overlap_area == pytest.approx(0.125) for r in rows)
