"""Point and polygon column expressions.

Geometry is held in plain Spark types, always in longitude/latitude degrees:

* a point is ``struct<x: double, y: double>`` with x = longitude;
* a polygon layer's geometry is
  ``array<array<array<struct<x: double, y: double>>>>``: polygons, then rings
  (ring 0 is the shell, later rings are holes), then vertices.

Measures are planar on longitude/latitude, which is accurate enough for one
city; the poles and the antimeridian are not supported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)
MULTIPOLYGON_DDL = "array<array<array<struct<x:double,y:double>>>>"


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """A point from longitude and latitude columns (NULL parts stay NULL fields)."""
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    return F.struct(lon_c.cast("double").alias("x"), lat_c.cast("double").alias("y"))


def point_x(geom: Column | str) -> Column:
    g = F.col(geom) if isinstance(geom, str) else geom
    return g.getField("x")


def point_y(geom: Column | str) -> Column:
    g = F.col(geom) if isinstance(geom, str) else geom
    return g.getField("y")


def all_vertices(geom: Column | str) -> Column:
    """Every vertex of a polygon layer's geometry, as one flat array."""
    g = F.col(geom) if isinstance(geom, str) else geom
    return F.flatten(F.flatten(g))


def vertices_in_range(geom: Column | str) -> Column:
    """True when every vertex lies within longitude +-180 and latitude +-90.

    False when any vertex is outside, has a missing coordinate, or when the
    geometry itself is NULL. Coordinates are not changed.
    """
    verts = all_vertices(geom)
    ok = F.forall(
        verts,
        lambda v: v.isNotNull()
        & (v["x"] >= -180.0)
        & (v["x"] <= 180.0)
        & (v["y"] >= -90.0)
        & (v["y"] <= 90.0),
    )
    return F.coalesce(ok, F.lit(False))


def ring_signed_area_sql(ring: str) -> str:
    """SQL for the signed (shoelace) area of one ring.

    Positive for counter-clockwise rings. Coordinates are taken relative to the
    ring's first vertex to keep the products small. The ring may be closed
    (last vertex = first) or open.
    """
    n = f"size({ring})"
    nxt = f"{ring}[(i + 1) % {n}]"
    cur = f"{ring}[i]"
    o = f"{ring}[0]"
    return (
        f"(aggregate(sequence(0, {n} - 1), 0D, (acc, i) -> acc + "
        f"(({cur}.x - {o}.x) * ({nxt}.y - {o}.y) - ({nxt}.x - {o}.x) * ({cur}.y - {o}.y))) / 2D)"
    )
