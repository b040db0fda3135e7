"""Properties over generated inputs: spatial joins against brute force, split joins, roll-up totals."""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from siteatlas.functions.geometry import MULTIPOLYGON_DDL
from siteatlas.jobs import census
from siteatlas.operators import spatial as S
from siteatlas.operators.joins import skew_split_join

FEW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _ring(pts):
    return [{"x": float(x), "y": float(y)} for x, y in [*pts, pts[0]]]


def _on_segment(px, py, a, b):
    cross = (b[0] - a[0]) * (py - a[1]) - (b[1] - a[1]) * (px - a[0])
    return cross == 0 and min(a[0], b[0]) <= px <= max(a[0], b[0]) and min(a[1], b[1]) <= py <= max(a[1], b[1])


def _inside(px, py, parts):
    """Brute force: on any edge is inside, else crossing parity per part (any odd part is inside)."""
    for part in parts:
        for ring in part:
            for a, b in zip(ring, ring[1:] + ring[:1]):
                if _on_segment(px, py, a, b):
                    return True
    for part in parts:
        odd = False
        for ring in part:
            for a, b in zip(ring, ring[1:] + ring[:1]):
                if (a[1] > py) != (b[1] > py):
                    x_at = a[0] + (py - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                    if x_at > px:
                        odd = not odd
        if odd:
            return True
    return False


coord = st.integers(min_value=-4, max_value=4)
triangle = st.tuples(st.tuples(coord, coord), st.tuples(coord, coord), st.tuples(coord, coord)).filter(
    lambda t: (t[1][0] - t[0][0]) * (t[2][1] - t[0][1]) != (t[2][0] - t[0][0]) * (t[1][1] - t[0][1])
)
feature = st.lists(triangle, min_size=1, max_size=3)
half = st.integers(min_value=-10, max_value=10).map(lambda v: v / 2)


@FEW
@given(
    features=st.lists(feature, min_size=1, max_size=3),
    pts=st.lists(st.tuples(half, half), min_size=1, max_size=25),
    cell=st.sampled_from([0.3, 1.0, 2.5, 16.0]),
)
def test_point_in_polygon_equals_brute_force_at_any_cell_size(spark, features, pts, cell):
    parts_of = {f"f{i}": [[list(t)] for t in tris] for i, tris in enumerate(features)}
    rows = [(name, [[_ring(r) for r in part] for part in parts]) for name, parts in parts_of.items()]
    layer = spark.createDataFrame(rows, f"name string, geometry {MULTIPOLYGON_DDL}")
    points = spark.createDataFrame([(float(x), float(y)) for x, y in pts], "px double, py double")
    got = Counter((r.px, r.py, r.name) for r in S.point_in_polygon_join(points, "px", "py", layer, ["name"], cell_size=cell).collect())
    want = Counter()
    for x, y in pts:
        hits = [name for name, parts in parts_of.items() if _inside(x, y, parts)]
        for name in hits or [None]:
            want[(float(x), float(y), name)] += 1
    assert got == want


rect = st.tuples(coord, coord, st.integers(1, 4), st.integers(1, 4)).map(lambda t: (t[0], t[1], t[0] + t[2], t[1] + t[3]))


def _box(x0, y0, x1, y1):
    return [[_ring([(x0, y0), (x1, y0), (x1, y1), (x0, y1)])]]


@FEW
@given(left=st.lists(rect, min_size=1, max_size=4), right=st.lists(rect, min_size=1, max_size=4))
def test_overlap_areas_equal_rectangle_intersections_and_are_symmetric(spark, left, right):
    ldf = spark.createDataFrame([(f"l{i}", _box(*r)) for i, r in enumerate(left)], f"a string, geometry {MULTIPOLYGON_DDL}")
    rdf = spark.createDataFrame([(f"r{i}", _box(*r)) for i, r in enumerate(right)], f"b string, geometry {MULTIPOLYGON_DDL}")
    got = {(r.a, r.b): r.overlap_area for r in S.polygon_overlaps(ldf, ["a"], rdf, ["b"]).collect()}
    back = {(r.a, r.b): r.overlap_area for r in S.polygon_overlaps(rdf.withColumnRenamed("b", "a"), ["a"], ldf.withColumnRenamed("a", "b"), ["b"]).collect()}
    for i, (x0, y0, x1, y1) in enumerate(left):
        for j, (u0, v0, u1, v1) in enumerate(right):
            true = max(0, min(x1, u1) - max(x0, u0)) * max(0, min(y1, v1) - max(y0, v0))
            area = got.get((f"l{i}", f"r{j}"), 0.0)
            assert abs(area - true) < 1e-9
            assert abs(back.get((f"r{j}", f"l{i}"), 0.0) - area) < 1e-9
            assert area <= min((x1 - x0) * (y1 - y0), (u1 - u0) * (v1 - v0)) + 1e-9


@FEW
@given(
    left=st.lists(st.sampled_from(["a", "b", "c", None]), min_size=0, max_size=40),
    right=st.lists(st.sampled_from(["a", "b", "d", None]), min_size=0, max_size=6),
    how=st.sampled_from(["inner", "left"]),
    hot=st.integers(0, 5),
)
def test_split_join_equals_brute_force(spark, left, right, how, hot):
    ldf = spark.createDataFrame([(i, k) for i, k in enumerate(left)], "i int, k string").repartition(3)
    rdf = spark.createDataFrame([(j, k) for j, k in enumerate(right)], "j int, rk string")
    got = Counter(map(tuple, skew_split_join(ldf, rdf, "k", "rk", how, hot_key_rows=hot, salt_buckets=3).collect()))
    want = Counter()
    for i, k in enumerate(left):
        hits = [(j, rk) for j, rk in enumerate(right) if rk == k]
        for j, rk in hits:
            want[(i, k, j, rk)] += 1
        if not hits and how == "left":
            want[(i, k, None, None)] += 1
    assert got == want


def test_roll_up_conserves_population(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        tracts = census.tract_profile(spark, d).agg({"total_population": "sum", "black_population": "sum"}).first()
        areas = census.community_profile(spark, d).agg({"total_population": "sum", "black_population": "sum"}).first()
        for col in ("sum(total_population)", "sum(black_population)"):
            assert abs((tracts[col] or 0) - (areas[col] or 0)) <= 1e-6 * max(1.0, abs(tracts[col] or 0))
