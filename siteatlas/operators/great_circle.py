"""Great-circle distance from points to the nearest place of every kind.

Longitude and latitude become positions on a sphere in space, where the straight
distance between two places grows with the way over the ground. There are no
poles or date line to care for there, and places can be laid on a grid of cubes.
As in the nearest-line join, the search goes down from the coarsest cubes: one
that begins beyond the far corner of another cannot hold the nearest place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most
from siteatlas.session import stored_once

EARTH_RADIUS_KM = 6371.0
# Side of the finest cubes in km. Each level's are 8 times as wide; one of the sixth level holds the Earth.
CUBE_SIZE = 0.4
LEVELS = 5
AXES = ("x", "y", "z")
# Keeps cubes that only rounding errors put behind the limit.
SLACK = 1e-6
# Each point opens some hundred cubes for every kind, so even a short list of points is spread over many tasks.
POINTS_PER_TASK = 32


def in_space(lon: Column, lat: Column) -> dict[str, Column]:
    """Kilometres along three axes, from a corner of the cube around the Earth."""
    lon, lat = F.radians(lon), F.radians(lat)
    at = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {axis: (value + 1) * EARTH_RADIUS_KM for axis, value in at.items()}


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def nearest_of_each_kind(
    points: DataFrame,
    keys: list[str],
    places: DataFrame,
    kind: str,
    lon: str = "lon",
    lat: str = "lat",
    distance_col: str = "km",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Distance in km from every point to the nearest place of each kind: ``keys``, ``kind``, ``distance_col``.

    ``keys`` identify a point. Both tables have ``lon`` and ``lat`` in degrees;
    rows without them, and places without a kind, are left out. The grid of
    places is broadcast up to ``max_broadcast_rows`` distinct places.
    """
    spots = places.select(F.col(kind).alias("kind"), lon, lat).dropna().distinct()
    spots = spots.select("kind", *[v.alias(a) for a, v in in_space(F.col(lon), F.col(lat)).items()])
    spots = stored_once(spots.select("*", *[F.floor(F.col(a) / CUBE_SIZE).alias(f"c{a}") for a in AXES]), "places_in_space")
    hint = F.broadcast if has_at_most(spots, max_broadcast_rows) else lambda table: table

    start = stored_once(points.select(*keys, lon, lat).dropna(subset=[lon, lat]), "points_in_space")
    # A stated number of tasks stays: going by bytes, Spark would join them up into one.
    start = start.repartition(max(1, math.ceil(start.count() / POINTS_PER_TASK)), *keys)
    found = start.select(
        *keys, *[v.alias(f"p{a}") for a, v in in_space(F.col(lon), F.col(lat)).items()], *[F.lit(0).cast("long").alias(f"n{a}") for a in AXES],
        F.lit(float("inf")).alias("limit"))
    for level in range(LEVELS - 1, -1, -1):
        side = CUBE_SIZE * 8**level
        cubes = hint(spots.select("kind", *[F.shiftright(f"c{a}", 3 * level).alias(f"c{a}") for a in AXES]).distinct())
        on = [F.shiftright(f"c{a}", 3) == F.col(f"n{a}") for a in AXES]
        if level < LEVELS - 1:
            found = found.withColumnRenamed("kind", "of_kind")
            on.append(F.col("of_kind") == F.col("kind"))
        found = found.join(cubes, on).drop("of_kind", *[f"n{a}" for a in AXES]).withColumnsRenamed({f"c{a}": f"n{a}" for a in AXES})
        low = [F.col(f"n{a}") * side - F.col(f"p{a}") for a in AXES]
        near = _length([F.greatest(v, -v - side, F.lit(0.0)) for v in low])
        far = _length([F.greatest(F.abs(v), F.abs(v + side)) for v in low])
        # What the wider cubes rule out need not be sorted for the new limit.
        found = found.filter(near <= F.col("limit"))
        found = found.withColumn("limit", F.min(far).over(Window.partitionBy(*keys, "kind")) + SLACK).filter(near <= F.col("limit"))

    found = found.withColumnRenamed("kind", "of_kind")
    met = found.join(hint(spots), [F.col("of_kind") == F.col("kind"), *[F.col(f"n{a}") == F.col(f"c{a}") for a in AXES]])
    straight = F.min(_length([F.col(a) - F.col(f"p{a}") for a in AXES]))
    over_ground = 2 * EARTH_RADIUS_KM * F.asin(F.least(straight / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    return met.groupBy(*keys, "kind").agg(over_ground.alias(distance_col)).withColumnRenamed("kind", kind)
