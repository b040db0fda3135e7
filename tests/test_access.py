"""Distances to the nearest places, against brute force and worked by hand."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from siteatlas.functions.geometry import MULTIPOLYGON_DDL
from siteatlas.operators.great_circle import nearest_of_each_kind
from siteatlas.operators.spatial import polygon_centers
from siteatlas.plans.access import access_by_area


def haversine(a, b):
    (lon1, lat1), (lon2, lat2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def square(x, y, side):
    return [{"x": float(a), "y": float(b)} for a, b in ((x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y))]


@pytest.mark.parametrize("limit", [2_000_000, 0])
def test_nearest_places_equal_brute_force(spark, limit):
    rnd = random.Random(5)
    near = [(rnd.uniform(-88, -87), rnd.uniform(41, 42)) for _ in range(40)]
    points = dict(enumerate(near + [(179.99, 10.0), (-179.99, -10.0), (0.0, 90.0), (12.0, -89.9)]))
    places = [(rnd.choice("abc"), rnd.uniform(-88, -87), rnd.uniform(41, 42)) for _ in range(200)]
    places += [("a", -179.98, 10.0), ("b", 100.0, 89.0), ("far", 20.0, -30.0)]
    noise = [(None, -87.5, 41.5), ("a", None, 41.5), ("lost", 1.0, None), places[0]]
    rows = nearest_of_each_kind(
        spark.createDataFrame([(k, *p) for k, p in points.items()] + [(99, None, 1.0)], "id int, lon double, lat double"), ["id"],
        spark.createDataFrame(places + noise, "type string, lon double, lat double"), "type", max_broadcast_rows=limit).collect()
    got = {(r.id, r.type): r.km for r in rows}
    assert len(rows) == len(got) == len(points) * 4
    for (k, kind), km in got.items():
        assert km == pytest.approx(min(haversine(points[k], p[1:]) for p in places if p[0] == kind), abs=1e-6)


def test_center_leaves_holes_out(spark):
    shapes = [("plain", [[square(-88, 41, 2)]]), ("hole", [[square(0, 0, 4), square(2, 2, 2)]]), ("flat", [[square(3, 3, 0)[:1] + square(5, 3, 0)[:1] * 2]])]
    rows = polygon_centers(spark.createDataFrame(shapes, f"k string, geometry {MULTIPOLYGON_DDL}"), ["k"]).collect()
    got = {r.k: (r.lon, r.lat) for r in rows}
    assert got["plain"] == pytest.approx((-87.0, 42.0))
    assert got["hole"] == pytest.approx((5 / 3, 5 / 3))
    assert got["flat"] == pytest.approx((4.0, 3.0))


def test_access_is_weighted_by_residents(spark):
    tracts = [("1", "north", 100, 0, [[square(-1, -1, 2)]]), ("2", "north", 300, None, [[square(1, -1, 2)]]), ("3", "south", None, 5, [[square(3, -1, 2)]])]
    profile = spark.createDataFrame(tracts, f"geoid string, community string, total_population long, black_population long, geometry {MULTIPOLYGON_DDL}")
    places = spark.createDataFrame([("Grocery", 0.0, 0.0)], "placesubtype string, lon double, lat double")
    got = {r.community: (r.mean_km, r.black_mean_km) for r in access_by_area(profile, places).collect()}
    degree = haversine((0, 0), (1, 0))
    assert got["north"] == (pytest.approx(1.5 * degree), None)
    assert got["south"] == (None, pytest.approx(4 * degree))


def test_search_of_few_points_is_spread_over_tasks(spark):
    points = spark.range(200).selectExpr("id", "-88 + id / 200 AS lon", "41.5D AS lat")
    places = spark.createDataFrame([("a", -87.5, 41.5), ("b", -87.2, 41.7)], "type string, lon double, lat double")
    found = nearest_of_each_kind(points, ["id"], places, "type")
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 400 and max(per_task) <= 200
