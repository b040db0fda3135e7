"""Distributed spatial joins on longitude/latitude polygons.

Spark has no spatial index, and a bare spatial predicate in a join condition
plans a nested-loop join. Both joins here turn the geometry into grid cells so
that Spark can use an ordinary equi-join, then finish with an exact test:

``point_in_polygon_join``
    Each polygon is laid on a grid. A cell on its border keeps the edges that
    run through the cell, and whether the cell's center is inside. The straight
    way from a point to that center crosses only those edges, so counting the
    crossings tells exactly whether the point is inside too. Cells that no edge
    reaches need no edges; between the borders of a large polygon, they are
    joined up into ever wider ones. A point lies in exactly one cell, so the
    left join needs no de-duplication.

``polygon_overlaps`` / ``largest_overlap_join``
    The area of the intersection of two polygon sets is an integral over x of
    the length shared by their vertical cross-sections. Written per edge pair,
    it is ``-1/2 * sum(s_e * s_f * integral |y_e(x) - y_f(x)| dx)`` over pairs of
    edges (one from each polygon) whose x-ranges overlap, where ``s`` is +1 for
    an edge that is a lower boundary and -1 for an upper one. Edges are cut at
    x-slab borders (slabs a few median edge widths wide) so the pairs are
    found by an equi-join on the slab, and the sum is an ordinary aggregate.
    Holes, multipolygons and either ring direction are handled by the sign.

All arithmetic is planar on longitude/latitude.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.functions.geometry import ring_signed_area_sql
from siteatlas.operators.joins import DEFAULT_BROADCAST_ROWS, DEFAULT_HOT_KEY_ROWS, skew_split_join
from siteatlas.session import stored_once

# Grid cell side in degrees for the point-in-polygon index: 1/128 degree, about
# 0.9 km north-south, which keeps a few edges per cell for city-sized areas.
DEFAULT_CELL_SIZE = 1.0 / 128.0
# Cell side for pairing polygons and slab width for overlap areas: 1/64 degree.
DEFAULT_OVERLAP_CELL_SIZE = 1.0 / 64.0
# Edge entries (about 60 bytes each) the broadcast cell index may hold.
DEFAULT_BROADCAST_EDGES = 5_000_000
# Widths of cells inside large polygons: 1, 8, 64, 512 and 4096 columns.
WIDE_LEVELS = 5
# Keeps the cells that only rounding errors put beside an edge.
SLACK = 1e-9
# Rounding of the overlap fraction used to rank and to call an overlap zero.
FRACTION_DIGITS = 9
# Rounding error of a height difference between two edges, as a share of their heights.
ROUNDING = 4e-16


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _num(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def _idx(expr: str, size: float) -> str:
    return f"CAST(floor(({expr}) / {_num(size)}) AS BIGINT)"


def _rings_sql(src: str, keys: list[str], geom: str, name: str) -> str:
    """CTEs ``{name}_rings``: keys, _part, _ring, _pts, _area (signed), _orient."""
    k = ", ".join(_q(c) for c in keys)
    return f"""{name}_parts AS (
  SELECT {k}, _part, _polys FROM {src} LATERAL VIEW posexplode({_q(geom)}) _pp AS _part, _polys
),
{name}_rings AS (
  SELECT {k}, _part, _ring, _pts, {ring_signed_area_sql('_pts')} AS _area,
         CASE WHEN _ring = 0 THEN signum({ring_signed_area_sql('_pts')})
              ELSE -signum({ring_signed_area_sql('_pts')}) END AS _orient
  FROM {name}_parts LATERAL VIEW posexplode(_polys) _rr AS _ring, _pts
  WHERE size(_pts) >= 3
)"""


def _edges_sql(src: str, keys: list[str], geom: str, name: str) -> str:
    """CTEs up to ``{name}_edges``: keys, part, orient, x1, y1, x2, y2 (non-degenerate edges)."""
    k = ", ".join(_q(c) for c in keys)
    nxt = "_pts[(i + 1) % size(_pts)]"
    return _rings_sql(src, keys, geom, name) + f""",
{name}_edges AS (
  SELECT {k}, _part AS part, _orient AS orient, x1, y1, x2, y2
  FROM {name}_rings
  LATERAL VIEW inline(transform(sequence(0, size(_pts) - 1), i -> named_struct(
      'x1', _pts[i].x, 'y1', _pts[i].y, 'x2', {nxt}.x, 'y2', {nxt}.y))) _ee AS x1, y1, x2, y2
  WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL
    AND NOT (x1 = x2 AND y1 = y2)
)"""


def polygon_rings(layer: DataFrame, keys: list[str], geom: str = "geometry") -> DataFrame:
    """One row per ring with its part index, ring index, vertices and orientation.

    ``_orient`` is the factor that makes the shell counter-clockwise and holes
    clockwise (0 for a degenerate ring with no area).
    """
    sql = "WITH " + _rings_sql("{layer}", keys, geom, "a") + " SELECT * FROM a_rings"
    return layer.sparkSession.sql(sql, layer=layer)


def polygon_areas(layer: DataFrame, keys: list[str], geom: str = "geometry", name: str = "area") -> DataFrame:
    """Planar area of every feature: shells minus holes, over all parts."""
    k = ", ".join(_q(c) for c in keys)
    sql = (
        "WITH " + _rings_sql("{layer}", keys, geom, "a")
        + f" SELECT {k}, sum(CASE WHEN _ring = 0 THEN abs(_area) ELSE -abs(_area) END) AS {_q(name)}"
        + f" FROM a_rings GROUP BY {k}"
    )
    return layer.sparkSession.sql(sql, layer=layer)


def polygon_edges(layer: DataFrame, keys: list[str], geom: str = "geometry") -> DataFrame:
    """One row per non-degenerate directed edge: keys, part, orient, x1, y1, x2, y2.

    Rings may be given closed (last vertex = first) or open; zero-length edges
    are dropped.
    """
    sql = "WITH " + _edges_sql("{layer}", keys, geom, "a") + " SELECT * FROM a_edges"
    return layer.sparkSession.sql(sql, layer=layer)


def polygon_centers(layer: DataFrame, keys: list[str], geom: str = "geometry") -> DataFrame:
    """Planar centroid of every feature, holes left out: keys, ``lon``, ``lat``.

    A feature without area has the mean of its edges' ends.
    """
    corner = F.col(geom)[0][0][0]
    edges = polygon_edges(layer.select(*keys, geom, corner["x"].alias("_ox"), corner["y"].alias("_oy")), [*keys, "_ox", "_oy"], geom)
    # Relative to a corner of the feature, so that large coordinates cost no digits.
    x1, x2, y1, y2 = F.col("x1") - F.col("_ox"), F.col("x2") - F.col("_ox"), F.col("y1") - F.col("_oy"), F.col("y2") - F.col("_oy")
    area = F.col("orient") * (x1 * y2 - x2 * y1)

    def center(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(F.sum((a + b) * area), 3 * F.sum(area)), F.avg((a + b) / 2))

    found = edges.groupBy(*keys, "_ox", "_oy").agg(center(x1, x2).alias("_dx"), center(y1, y2).alias("_dy"))
    return found.select(*keys, (F.col("_ox") + F.col("_dx")).alias("lon"), (F.col("_oy") + F.col("_dy")).alias("lat"))


def polygon_cell_index(
    layer: DataFrame, keys: list[str], geom: str = "geometry", cell_size: float = DEFAULT_CELL_SIZE, levels: int = 1
) -> DataFrame:
    """Grid cells of every polygon with what a point in the cell must be tested against.

    Columns: the keys, ``_cell_level``, ``_cell_r``, ``_cell_c``,
    ``_cell_inside``, ``_from_x``, ``_from_y``, ``_from_parts`` and
    ``_cell_edges`` (array of ``struct<part, x1, y1, x2, y2, cmin, cmax>``).

    A cell that no edge reaches lies wholly inside (``_cell_inside``, no edges)
    or wholly outside (left out). Any other cell has a start point whose place
    is known: ``_from_parts`` are the polygon parts around it. It is the cell's
    center or, should an edge run through that, a point left of the polygon,
    with all edges on the way there.

    Cells of level k are one row high and ``8^k`` columns wide. With one level
    the index grows with the polygons' areas, with more only with their borders.
    """
    k = ", ".join(_q(c) for c in keys)
    size = _num(cell_size)
    at = "(e.x1 + ({y} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1))"
    ends = [at.format(y=y) for y in (f"greatest(least(e.y1, e.y2), _cell_r * {size})",
                                     f"least(greatest(e.y1, e.y2), (_cell_r + 1) * {size})")]
    # The part of an edge within a strip, a little longer for rounding but no longer than the edge.
    left = f"if(e.y1 = e.y2, least(e.x1, e.x2), greatest(least(e.x1, e.x2), least({', '.join(ends)}) - {_num(SLACK)}))"
    right = f"if(e.y1 = e.y2, greatest(e.x1, e.x2), least(greatest(e.x1, e.x2), greatest({', '.join(ends)}) + {_num(SLACK)}))"
    center_x, center_y = f"((c + 0.5D) * {size})", f"((_cell_r + 0.5D) * {size})"
    around_center = _odd_parts_sql("_mid_edges", _ray_crosses_sql(center_x, center_y), _NO_PARTS)
    on_edge = _on_edge_sql("b.edges", center_x.replace("c +", "b.c +"), center_y)
    wide = ", ".join(_wide_cells_sql(level, level == levels - 1) for level in range(levels))
    sql = "WITH " + _edges_sql("{layer}", keys, geom, "a") + f""",
cell_edges AS (
  SELECT {k}, _cell_r, named_struct('part', e.part, 'x1', e.x1, 'y1', e.y1, 'x2', e.x2, 'y2', e.y2,
                                    'cmin', {_idx(left, cell_size)}, 'cmax', {_idx(right, cell_size)}) AS _edge
  FROM a_edges e
  LATERAL VIEW explode(sequence({_idx('least(e.y1, e.y2)', cell_size)}, {_idx('greatest(e.y1, e.y2)', cell_size)})) _sr AS _cell_r
),
strips AS (
  SELECT {k}, _cell_r, collect_list(_edge) AS _strip_edges FROM cell_edges GROUP BY {k}, _cell_r
),
columns AS (  -- inline() has both lists made once for a strip, not again for each of its cells
  SELECT * FROM strips LATERAL VIEW inline(array(named_struct(
    '_mid_edges', filter(_strip_edges, e -> (e.y1 > {center_y}) <> (e.y2 > {center_y})),
    '_hit', array_sort(array_distinct(flatten(transform(_strip_edges, e -> sequence(e.cmin, e.cmax)))))))) _cc
),
cells AS (
  SELECT {k}, _cell_r, explode(concat(
    transform(
      transform(_hit, c -> named_struct('c', c, 'edges', filter(_strip_edges, e -> e.cmin <= c AND e.cmax >= c))),
      b -> if({on_edge},
        named_struct('level', 0, 'c', b.c, 'inside', false, 'x', (_hit[0] - 1) * {size}, 'parts', {_NO_PARTS},
                     'edges', filter(_strip_edges, e -> e.cmin <= b.c)),
        named_struct('level', 0, 'c', b.c, 'inside', false, 'x', {center_x.replace('c +', 'b.c +')},
                     'parts', {around_center.replace('(c +', '(b.c +')}, 'edges', b.edges))),
    flatten(transform(
      filter(
        transform(_hit, (h, i) -> named_struct('a', h + 1, 'b', coalesce(get(_hit, i + 1), h) - 1)),
        g -> g.b >= g.a AND size({around_center.replace('(c +', '(g.a +')}) > 0),
      g -> concat({wide}))))) AS cell
  FROM columns
)
SELECT {k}, cell.level AS _cell_level, _cell_r, cell.c AS _cell_c, cell.inside AS _cell_inside,
       cell.x AS _from_x, {center_y} AS _from_y, cell.parts AS _from_parts, cell.edges AS _cell_edges
FROM cells"""
    return layer.sparkSession.sql(sql, layer=layer)


def _wide_cells_sql(level: int, widest: bool) -> str:
    """Cells of one level that lie in the columns ``g.a`` to ``g.b`` and in no wider cell there."""
    def ends(n: int) -> tuple[str, str]:
        side = 8**n
        return f"CAST(ceil(g.a / {side}D) AS BIGINT)", f"(CAST(floor((g.b + 1) / {side}D) AS BIGINT) - 1)"

    (first, last), (next_first, next_last) = ends(level), ends(level + 1)
    cells = f"if({last} >= {first}, sequence({first}, greatest({first}, {last})), CAST(array() AS array<bigint>))"
    if not widest:
        cells = f"filter({cells}, c -> NOT (floor(c / 8D) BETWEEN {next_first} AND {next_last}))"
    return (f"transform({cells}, c -> named_struct('level', {level}, 'c', c, 'inside', true, 'x', 0D, 'parts', {_NO_PARTS}, "
            "'edges', filter(_strip_edges, e -> false)))")


def bbox_cell_bounds(layer: DataFrame, geom: str = "geometry", cell_size: float = DEFAULT_CELL_SIZE) -> tuple[int, int]:
    """Upper bounds on the rows and the edge entries of the layer's cell index.

    Rows: the grid cells covered by the features' bounding boxes. Edge
    entries: per feature, those cells times its vertex count (a cell never
    holds more edges than its feature has). One pass over the features and a
    global sum (no shuffle of the layer), so the index is proven small, or
    not, without building it.
    """
    verts = f"flatten(flatten({_q(geom)}))"
    box = (
        f"array_min(transform({verts}, v -> v.x)) AS minx, array_max(transform({verts}, v -> v.x)) AS maxx, "
        f"array_min(transform({verts}, v -> v.y)) AS miny, array_max(transform({verts}, v -> v.y)) AS maxy, "
        f"size({verts}) AS nv"
    )
    cells = (
        f"({_idx('maxy', cell_size)} - {_idx('miny', cell_size)} + 1) * "
        f"({_idx('maxx', cell_size)} - {_idx('minx', cell_size)} + 1)"
    )
    sql = (
        f"SELECT coalesce(sum({cells}), 0) AS n, coalesce(sum({cells} * nv), 0) AS e "
        f"FROM (SELECT {box} FROM {{layer}}) WHERE minx IS NOT NULL AND miny IS NOT NULL"
    )
    row = layer.sparkSession.sql(sql, layer=layer).first()
    return int(row["n"]), int(row["e"])


def bbox_cell_count(layer: DataFrame, geom: str = "geometry", cell_size: float = DEFAULT_CELL_SIZE) -> int:
    """Grid cells covered by the bounding boxes of all features: at least the rows of their cell index."""
    return bbox_cell_bounds(layer, geom, cell_size)[0]


_NO_PARTS = "CAST(array() AS array<int>)"


def _side_sql(px: str, py: str) -> str:
    """On which side of edge ``e`` a point lies: the sign of a cross product, 0 on the edge's line."""
    return f"((e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1))"


def _ray_crosses_sql(px: str, py: str) -> str:
    """Whether edge ``e`` crosses the ray that runs from a point to the right."""
    return f"((e.y1 > {py}) <> (e.y2 > {py}) AND (({_side_sql(px, py)} > 0D) = (e.y2 > e.y1)))"


def _way_crosses_sql(px: str, py: str, qx: str, qy: str) -> str:
    """Whether edge ``e`` crosses the straight way between two points that are not on it.

    A vertex on the way counts as lying on one fixed side of it, for both of its
    edges, so passing through a vertex is one crossing or none or two, as it should be.
    """
    def beside(x: str, y: str) -> str:
        return f"(({qx} - {px}) * ({y} - {py}) - ({qy} - {py}) * ({x} - {px})) > 0D"

    return (f"(({beside('e.x1', 'e.y1')}) <> ({beside('e.x2', 'e.y2')})"
            f" AND ({_side_sql(px, py)} > 0D) <> ({_side_sql(qx, qy)} > 0D))")


def _odd_parts_sql(edges: str, crosses: str, start: str) -> str:
    """The polygon parts in ``start``, each taken out or put in again at every crossing of its edges."""
    return (f"aggregate({edges}, {start}, (acc, e) -> CASE WHEN NOT {crosses} THEN acc "
            "WHEN array_contains(acc, e.part) THEN array_remove(acc, e.part) ELSE array_append(acc, e.part) END)")


def _on_edge_sql(edges: str, px: str, py: str) -> str:
    # The range checks come first: they fail for almost every edge.
    return (f"exists({edges}, e -> {py} >= least(e.y1, e.y2) AND {py} <= greatest(e.y1, e.y2)"
            f" AND {px} >= least(e.x1, e.x2) AND {px} <= greatest(e.x1, e.x2) AND {_side_sql(px, py)} = 0D)")


def _point_in_cell_sql() -> str:
    """Exact test of the point (_px, _py) in its cell; a point on an edge or vertex is inside.

    Crossings are counted per polygon part, so that a multipolygon counts all of
    its parts. Parts numbered below 64 are bits of one long, which allocates
    nothing; with higher numbers the odd parts are kept as an array.
    """
    crosses = _way_crosses_sql("_px", "_py", "_from_x", "_from_y")
    bits = "aggregate(_from_parts, 0L, (acc, p) -> acc ^ shiftleft(1L, p))"
    mask = f"aggregate(_cell_edges, {bits}, (acc, e) -> CASE WHEN {crosses} THEN acc ^ shiftleft(1L, e.part) ELSE acc END) <> 0L"
    many = "exists(_cell_edges, e -> e.part >= 64) OR exists(_from_parts, p -> p >= 64)"
    parts = f"size({_odd_parts_sql('_cell_edges', crosses, '_from_parts')}) > 0"
    return f"_cell_inside OR (CASE WHEN {many} THEN {parts} ELSE {mask} END) OR {_on_edge_sql('_cell_edges', '_px', '_py')}"


POINT_IN_CELL_SQL = _point_in_cell_sql()


def _cells_with_points(pts: DataFrame, polygons: DataFrame, keys: list[str], geom: str, cell_size: float) -> DataFrame:
    """The polygons' index for only those cells that hold points, found through cells of several widths."""
    index = polygon_cell_index(polygons, keys, geom, cell_size, WIDE_LEVELS)
    widths = F.array(*[F.struct(F.lit(n).alias("_level"), F.shiftright("_pc", 3 * n).alias("_wide_c")) for n in range(WIDE_LEVELS)])
    held = pts.select("_pr", "_pc").dropna().distinct().select("*", F.inline(widths))
    on = (F.col("_pr") == F.col("_cell_r")) & (F.col("_level") == F.col("_cell_level")) & (F.col("_wide_c") == F.col("_cell_c"))
    found = held.join(index, on).drop("_cell_r", "_cell_c", "_level", "_wide_c")
    return stored_once(found.withColumnsRenamed({"_pr": "_cell_r", "_pc": "_cell_c"}), "point_cells")


def point_in_polygon_join(
    points: DataFrame,
    x: Column | str,
    y: Column | str,
    polygons: DataFrame,
    keys: list[str],
    geom: str = "geometry",
    cell_size: float = DEFAULT_CELL_SIZE,
    max_broadcast_cells: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_edges: int = DEFAULT_BROADCAST_EDGES,
    hot_cell_points: int = DEFAULT_HOT_KEY_ROWS,
    salt_buckets: int = 32,
) -> DataFrame:
    """Left spatial join: every point row with each polygon that contains it.

    A point inside no polygon keeps one row with NULL keys; a point on a
    border shared by k polygons gives k rows. Points with a NULL coordinate
    match nothing. Output columns are the points' columns, then ``keys``.

    The cell index is broadcast when ``bbox_cell_bounds`` proves it has at
    most ``max_broadcast_cells`` rows and ``max_broadcast_edges`` edge
    entries, so the points are never shuffled. For larger polygons only the
    cells that hold points are looked up, in an index that grows with the
    polygons' borders, and counted. If they are too many as well,
    both sides shuffle on the cell; a cell holding more than
    ``hot_cell_points`` points (one busy address) has its points salted over
    ``salt_buckets`` tasks, each meeting a copy of that cell's index rows only.
    """
    clash = set(keys) & set(points.columns)
    if clash:
        raise ValueError(f"point columns clash with polygon keys: {sorted(clash)}")
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    out_cols = list(points.columns)
    px, py = xc.cast("double"), yc.cast("double")
    pts = points.select(
        "*",
        px.alias("_px"),
        py.alias("_py"),
        _cell(py, cell_size).alias("_pr"),
        _cell(px, cell_size).alias("_pc"),
    )
    n_cells, n_edges = bbox_cell_bounds(polygons, geom, cell_size)
    if (n_cells <= max_broadcast_cells and n_edges <= max_broadcast_edges) or points.isStreaming:
        cells = polygon_cell_index(polygons, keys, geom, cell_size)
    else:
        cells = _cells_with_points(pts, polygons, keys, geom, cell_size)
        n_cells, n_edges = cells.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("_cell_edges")), F.lit(0))).first()
    if n_cells <= max_broadcast_cells and n_edges <= max_broadcast_edges:
        cond = (F.col("_pr") == F.col("_cell_r")) & (F.col("_pc") == F.col("_cell_c"))
        joined = pts.join(F.broadcast(cells), cond & F.expr(POINT_IN_CELL_SQL), "left")
    else:
        joined = skew_split_join(
            pts, cells, ["_pr", "_pc"], ["_cell_r", "_cell_c"], "left",
            hot_key_rows=hot_cell_points, salt_buckets=salt_buckets, condition=F.expr(POINT_IN_CELL_SQL),
        )
    return joined.select(*out_cols, *keys)


# A slab is about this many typical edge widths wide.
EDGES_PER_SLAB = 4
# Slabs are never narrower than the cell side divided by this.
MAX_SLABS_PER_CELL = 1024


def slab_width_for(
    left: DataFrame,
    left_keys: list[str],
    right: DataFrame,
    right_keys: list[str],
    geom: str = "geometry",
    cell_size: float = DEFAULT_OVERLAP_CELL_SIZE,
) -> float:
    """Slab width for overlap areas: a few median edge widths, as a power of two.

    The median x-extent of the non-vertical edges of both layers comes from
    one approximate-percentile aggregate (a single number reaches the driver).
    The width is ``EDGES_PER_SLAB`` times that, rounded down to a power of two
    so slab borders are exact, and kept between ``cell_size /
    MAX_SLABS_PER_CELL`` and ``cell_size``. Any width gives the same areas;
    it only sets how many edge pairs a slab forms.
    """
    def widths(layer: DataFrame, keys: list[str]) -> DataFrame:
        e = polygon_edges(layer.select(*keys, geom), keys, geom)
        return e.filter(F.col("x1") != F.col("x2")).select(F.abs(F.col("x2") - F.col("x1")).alias("_w"))

    both = widths(left, left_keys).unionByName(widths(right, right_keys))
    median = both.agg(F.percentile_approx("_w", 0.5, 1000).alias("m")).first()["m"]
    if median is None or not median > 0:
        return cell_size
    raw = min(cell_size, max(cell_size / MAX_SLABS_PER_CELL, EDGES_PER_SLAB * median))
    return 2.0 ** math.floor(math.log2(raw))


def polygon_overlaps(
    left: DataFrame,
    left_keys: list[str],
    right: DataFrame,
    right_keys: list[str],
    geom: str = "geometry",
    cell_size: float = DEFAULT_OVERLAP_CELL_SIZE,
    slab_width: float | None = None,
) -> DataFrame:
    """Planar intersection area of every pair of features whose boxes overlap.

    Returns ``left_keys + right_keys + [overlap_area]``. Pairs that only touch
    come out with an area of (numerically) zero; callers decide the tolerance.

    Candidate pairs come from box cells (side ``cell_size``) joined on the
    cell, each pair kept only in the cell holding the lower-left corner of the
    two boxes' intersection. Edges are cut at x-slab borders. A pair is spread over
    the slabs that its boxes share, and meets the edges of each polygon there by
    an equi-join on polygon and slab. So no pair compares every edge with every
    other, and a large polygon's edges meet only the small ones in their slab. The slab width follows the edges' own lengths (see
    ``slab_width_for``) unless given, so a slab meets only a few edges of each
    boundary pass however detailed the boundaries are.
    """
    if set(left_keys) & set(right_keys):
        raise ValueError("left and right keys must have different names")
    s = cell_size
    w = slab_width if slab_width is not None else slab_width_for(left, left_keys, right, right_keys, geom, cell_size)
    lk = ", ".join(_q(c) for c in left_keys)
    rk = ", ".join(_q(c) for c in right_keys)

    def bb(name: str, k: str) -> str:
        return f"""{name}_bb AS (
  SELECT {k}, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
         min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy
  FROM {name}_edges GROUP BY {k}
),
{name}_cells AS (
  SELECT {k}, minx, maxx, miny, maxy, _gr, _gc FROM {name}_bb
  LATERAL VIEW explode(sequence({_idx('miny', s)}, {_idx('maxy', s)})) _g1 AS _gr
  LATERAL VIEW explode(sequence({_idx('minx', s)}, {_idx('maxx', s)})) _g2 AS _gc
),
{name}_slab AS (
  SELECT * FROM (
    SELECT {k}, orient * signum(x2 - x1) AS sgn, x1, y1, x2, y2, _slab,
           greatest(_lo, _slab * {_num(w)}) AS xa, least(_hi, (_slab + 1) * {_num(w)}) AS xb
    FROM (SELECT *, least(x1, x2) AS _lo, greatest(x1, x2) AS _hi FROM {name}_edges WHERE x1 <> x2 AND orient <> 0)
    LATERAL VIEW explode(sequence({_idx('_lo', w)}, {_idx('_hi', w)})) _sl AS _slab
  ) WHERE xb > xa
)"""

    def on(a: str, b: str, keys: list[str]) -> str:
        return " AND ".join(f"{a}.{_q(c)} = {b}.{_q(c)}" for c in keys)

    def y_at(t: str, x: str) -> str:
        return f"({t}.y1 + ({x} - {t}.x1) * ({t}.y2 - {t}.y1) / ({t}.x2 - {t}.x1))"

    pl = ", ".join(f"l.{_q(c)}" for c in left_keys)
    pr = ", ".join(f"r.{_q(c)}" for c in right_keys)
    sql = (
        "WITH " + _edges_sql("{left}", left_keys, geom, "l") + ",\n"
        + _edges_sql("{right}", right_keys, geom, "r") + ",\n"
        + bb("l", lk) + ",\n" + bb("r", rk) + f""",
pairs AS (
  SELECT {pl}, {pr}, greatest(l.minx, r.minx) AS _from, least(l.maxx, r.maxx) AS _to FROM l_cells l JOIN r_cells r ON l._gr = r._gr AND l._gc = r._gc
  WHERE l.minx < r.maxx AND r.minx < l.maxx AND l.miny < r.maxy AND r.miny < l.maxy
    AND {_idx('greatest(l.minx, r.minx)', s)} = l._gc AND {_idx('greatest(l.miny, r.miny)', s)} = l._gr
),
shared AS (
  SELECT * FROM pairs LATERAL VIEW explode(sequence({_idx('_from', w)}, {_idx('_to', w)})) _sh AS _slab
),
ep AS (
  SELECT {", ".join(f"p.{_q(c)}" for c in left_keys + right_keys)}, a.sgn * b.sgn AS ss,
         greatest(a.xa, b.xa) AS xl, least(a.xb, b.xb) AS xr,
         a.x1 AS ax1, a.y1 AS ay1, a.x2 AS ax2, a.y2 AS ay2, b.x1 AS bx1, b.y1 AS by1, b.x2 AS bx2, b.y2 AS by2
  FROM shared p
  JOIN l_slab a ON {on('p', 'a', left_keys)} AND p._slab = a._slab
  JOIN r_slab b ON {on('p', 'b', right_keys)} AND p._slab = b._slab
),
ed AS (
  SELECT {lk}, {rk}, ss, xr - xl AS w, abs(ay1) + abs(ay2) + abs(by1) + abs(by2) AS size,
         {y_at('_a', 'xl')} - {y_at('_b', 'xl')} AS d0,
         {y_at('_a', 'xr')} - {y_at('_b', 'xr')} AS d1
  FROM (SELECT *, named_struct('x1', ax1, 'y1', ay1, 'x2', ax2, 'y2', ay2) AS _a,
                  named_struct('x1', bx1, 'y1', by1, 'x2', bx2, 'y2', by2) AS _b
        FROM ep WHERE xr > xl)
)
SELECT {lk}, {rk},
       sum(-0.5 * ss * CASE WHEN d0 * d1 >= 0 THEN w * (abs(d0) + abs(d1)) / 2
                            ELSE w * (d0 * d0 + d1 * d1) / (2 * (abs(d0) + abs(d1))) END) AS overlap_area,
       sum(w * size) * {ROUNDING} AS area_error
FROM ed GROUP BY {lk}, {rk}"""
    )
    return left.sparkSession.sql(sql, left=left, right=right)


def overlap_fractions(
    left: DataFrame,
    left_keys: list[str],
    right: DataFrame,
    right_keys: list[str],
    geom: str = "geometry",
    cell_size: float = DEFAULT_OVERLAP_CELL_SIZE,
) -> DataFrame:
    """Pairs with positive shared area, with the area and its share of the left feature.

    Columns: ``left_keys + right_keys + [overlap_area, left_fraction,
    rounded_fraction]``. A pair overlaps when its area is larger than the
    rounding error of its own sum, however small its share is; pairs that only
    touch are absent.
    """
    ov = polygon_overlaps(left, left_keys, right, right_keys, geom, cell_size)
    areas = polygon_areas(left, left_keys, geom, "_left_area")
    out = ov.join(areas, left_keys)
    frac = F.try_divide(F.col("overlap_area"), F.col("_left_area"))
    out = out.withColumn("left_fraction", frac).withColumn(
        "rounded_fraction", F.round(F.col("left_fraction"), FRACTION_DIGITS)
    )
    return out.filter(F.col("overlap_area") > F.col("area_error")).drop("_left_area", "area_error")


def largest_overlap_join(
    left: DataFrame,
    left_keys: list[str],
    right: DataFrame,
    right_key: str,
    geom: str = "geometry",
    cell_size: float = DEFAULT_OVERLAP_CELL_SIZE,
    fraction_col: str = "overlap_fraction",
) -> DataFrame:
    """Give every left feature the one right feature it shares most area with.

    Ranking is by the shared area as a fraction of the left feature, rounded to
    nine places, then by the lowest right key in binary order. A left feature
    with no positive overlap keeps its row with a NULL key and a fraction of 0.
    Output: the left columns, ``right_key`` and ``fraction_col``.
    """
    fr = overlap_fractions(left, left_keys, right.select(right_key, geom), [right_key], geom, cell_size)
    w = Window.partitionBy(*left_keys).orderBy(F.col("rounded_fraction").desc(), F.col(right_key).asc())
    best = (
        fr.filter(F.col("rounded_fraction") > 0).withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(*left_keys, right_key, F.col("rounded_fraction").alias(fraction_col))
    )
    out = left.join(best, left_keys, "left")
    return out.withColumn(fraction_col, F.coalesce(F.col(fraction_col), F.lit(0.0)))
