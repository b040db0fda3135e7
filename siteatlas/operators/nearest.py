"""Nearest-line join: give every point the closest of many line features, at any distance.

Spark has no nearest-neighbour join, and comparing every point with every line
does not scale. Lines are laid on a fine grid, and the grid's filled cells are
summed up in ever coarser ones, each holding 8 x 8 of the level below. Points
are first reduced to the cells they lie in. For each of those the search goes
down from the coarsest level: a filled cell surely holds a line no farther than
its far corner, so cells that begin beyond the nearest such corner are dropped,
and only the others are opened. The work for a point cell therefore depends
neither on the size of the map nor on how far away the lines are.

What is left are the few edges that can be nearest to some point of the cell. One
equi-join on the cell brings them to the points, where exact distances decide.

Distances are taken on the plane where degrees of longitude are multiplied by
the cosine of the point's latitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.operators.joins import DEFAULT_HOT_KEY_ROWS, has_at_most, skew_split_join
from siteatlas.session import stored_once

# Side of the finest cells in degrees, about 200 m north-south: a few street segments each.
DEFAULT_CELL_SIZE = 1.0 / 512.0
# Each level's cells are 8 times as wide; four of the top level's cover the globe.
LEVEL_BITS = 3
TOP_LEVEL = 6
# Distances are compared after rounding to this many places.
DISTANCE_DIGITS = 9
# Edges (about 80 bytes each) that the broadcast index of the points' cells may hold.
MAX_BROADCAST_EDGES = 1_000_000
# Keeps cells and edges that only rounding errors put behind the limit.
SLACK = 1e-8


def line_edges(lines: DataFrame, keys: list[str], geom: str = "geometry") -> DataFrame:
    """One row per straight piece of every line: ``feature`` (the keys), x1, y1, x2, y2, with x1 <= x2.

    A line of one vertex is a piece of no length; vertices without coordinates
    are skipped.
    """
    whole = F.filter(F.col(geom), lambda v: v["x"].isNotNull() & v["y"].isNotNull())
    rows = lines.select(F.struct(*keys).alias("feature"), whole.alias("v")).filter(F.size("v") > 0)
    ends = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("v") - 2, F.lit(0))),
        lambda i: F.array_sort(F.array(F.col("v")[i], F.col("v")[F.least(i + 1, F.size("v") - 1)])),
    )
    pieces = rows.select("feature", F.explode(ends).alias("e"))
    return pieces.select(
        "feature", F.col("e")[0]["x"].alias("x1"), F.col("e")[0]["y"].alias("y1"),
        F.col("e")[1]["x"].alias("x2"), F.col("e")[1]["y"].alias("y2"),
    ).distinct()


def edge_cells(edges: DataFrame, size: float) -> DataFrame:
    """Every edge with each grid cell (``r``, ``c``) it runs through, found column by column."""
    def cell(v: Column) -> Column:
        return F.floor(v / size)

    columns = edges.withColumn("c", F.explode(F.sequence(cell(F.col("x1")), cell(F.col("x2")))))
    slope = F.coalesce(F.try_divide(F.col("y2") - F.col("y1"), F.col("x2") - F.col("x1")), F.lit(0.0))
    at_start = F.col("y1") + (F.greatest("x1", F.col("c") * size) - F.col("x1")) * slope
    at_end = F.when(F.col("x1") == F.col("x2"), F.col("y2")).otherwise(
        F.col("y1") + (F.least("x2", (F.col("c") + 1) * size) - F.col("x1")) * slope)
    low, high = F.least(at_start, at_end) - SLACK, F.greatest(at_start, at_end) + SLACK
    return columns.withColumn("r", F.explode(F.sequence(cell(low), cell(high))))


def segment_distance(px: Column, py: Column, shrink: Column, edge: Column) -> Column:
    """Distance from a point to a straight piece, with longitudes multiplied by ``shrink``."""
    dx, dy = (edge["x2"] - edge["x1"]) * shrink, edge["y2"] - edge["y1"]
    ox, oy = (px - edge["x1"]) * shrink, py - edge["y1"]
    along = F.coalesce(F.try_divide(ox * dx + oy * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    gx, gy = ox - along * dx, oy - along * dy
    return F.sqrt(gx * gx + gy * gy)


def candidate_edges(cells: DataFrame, edges: DataFrame, size: float, max_broadcast_rows: int) -> DataFrame:
    """The edges that can be nearest to some point of each cell (``qr``, ``qc``), as an array ``edges``."""
    on_grid = stored_once(edge_cells(edges, size), "line_cells")
    # No level has more rows than the finest grid.
    hint = F.broadcast if has_at_most(on_grid, max_broadcast_rows) else lambda table: table
    x0, y0 = F.col("qc") * size, F.col("qr") * size
    shrinks = [F.abs(F.cos(F.radians(y))) for y in (y0, y0 + size)]
    found = cells.select("qr", "qc", F.least(*shrinks).alias("least_shrink"), F.greatest(*shrinks).alias("most_shrink"))
    by_cell = Window.partitionBy("qr", "qc")
    corners = F.array(*[F.struct(F.lit(r).cast("long").alias("nr"), F.lit(c).cast("long").alias("nc")) for r in (-1, 0) for c in (-1, 0)])
    found = found.repartition("qr", "qc").select("*", F.inline(corners)).withColumn("limit", F.lit(float("inf")))
    for level in range(TOP_LEVEL - 1, -1, -1):
        side = size * 2 ** (LEVEL_BITS * level)
        nodes = hint(on_grid.select(*[F.shiftright(c, LEVEL_BITS * level).alias(c) for c in ("r", "c")]).distinct())
        inner = (F.shiftright("r", LEVEL_BITS) == F.col("nr")) & (F.shiftright("c", LEVEL_BITS) == F.col("nc"))
        found = found.join(nodes, inner).drop("nr", "nc").withColumnsRenamed({"r": "nr", "c": "nc"})
        nx, ny = F.col("nc") * side, F.col("nr") * side
        near_x = F.greatest(nx - (x0 + size), x0 - (nx + side), F.lit(0.0)) * F.col("least_shrink")
        near_y = F.greatest(ny - (y0 + size), y0 - (ny + side), F.lit(0.0))
        far_x = F.greatest(nx + side - x0, x0 + size - nx) * F.col("most_shrink")
        far_y = F.greatest(ny + side - y0, y0 + size - ny)
        found = found.withColumn("near", F.sqrt(near_x * near_x + near_y * near_y)).filter(F.col("near") <= F.col("limit"))
        found = found.withColumn("limit", F.min(F.sqrt(far_x * far_x + far_y * far_y)).over(by_cell) + SLACK)
        found = found.filter(F.col("near") <= F.col("limit"))

    found = found.join(hint(on_grid), (F.col("r") == F.col("nr")) & (F.col("c") == F.col("nc")))
    # From the cell's center, an edge that is nearest to one of its points is at most the cell's diagonal farther than another.
    edge = {name: F.col(name) for name in ("x1", "y1", "x2", "y2")}
    at_least, at_most = (segment_distance(x0 + size / 2, y0 + size / 2, F.col(s), edge) for s in ("least_shrink", "most_shrink"))
    found = found.withColumn("limit", F.min(at_most).over(by_cell) + size * F.sqrt(1 + F.col("most_shrink") ** 2) + SLACK)
    found = found.filter(at_least <= F.col("limit"))
    return found.groupBy("qr", "qc").agg(F.collect_set(F.struct("feature", *edge)).alias("edges"))


def nearest_line_join(
    points: DataFrame,
    x: str,
    y: str,
    lines: DataFrame,
    keys: list[str],
    geom: str = "geometry",
    distance_col: str = "distance",
    cell_size: float = DEFAULT_CELL_SIZE,
    max_broadcast_rows: int = 2_000_000,
    max_broadcast_edges: int = MAX_BROADCAST_EDGES,
    hot_cell_points: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Left join of every point row with the one line feature nearest to it.

    A feature is all rows of ``lines`` (``geom``: array of x/y vertices, in
    degrees) that share ``keys``. Distances are rounded to nine places; equal
    ones go to the lowest keys, in their order. Points without coordinates, and
    all points when there is no line, get NULLs. Output: the points' columns,
    ``keys`` and ``distance_col``.

    The points are only shuffled when the edges found for their cells are too
    many to broadcast; a cell with more than ``hot_cell_points`` points is then
    split over several tasks.
    """
    clash = {*keys, distance_col} & set(points.columns)
    if clash:
        raise ValueError(f"point columns clash with the line's: {sorted(clash)}")
    rows = points.select(
        F.struct("*").alias("point"), F.floor(F.col(y) / cell_size).alias("pr"), F.floor(F.col(x) / cell_size).alias("pc"),
        F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py"),
    )
    cells = rows.select(F.col("pr").alias("qr"), F.col("pc").alias("qc")).dropna().distinct()
    index = stored_once(candidate_edges(cells, line_edges(lines, keys, geom), cell_size, max_broadcast_rows), "near_edges")
    held = index.agg(F.sum(F.size("edges"))).first()[0] or 0
    if held <= max_broadcast_edges:
        joined = rows.join(F.broadcast(index), (F.col("pr") == F.col("qr")) & (F.col("pc") == F.col("qc")), "left")
    else:
        joined = skew_split_join(rows, index, ["pr", "pc"], ["qr", "qc"], "left", hot_key_rows=hot_cell_points)
    shrink = F.cos(F.radians(F.col("py")))
    best = F.array_min(F.transform("edges", lambda e: F.struct(
        F.round(segment_distance(F.col("px"), F.col("py"), shrink, e), DISTANCE_DIGITS).alias("distance"), e["feature"].alias("feature"))))
    out = joined.select("point", best.alias("best"))
    return out.select("point.*", *[F.col(f"best.feature.{k}").alias(k) for k in keys], F.col("best.distance").alias(distance_col))
