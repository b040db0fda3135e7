"""Every point gets its nearest line: against a comparison with every edge."""

from __future__ import annotations

import math
import random

import pytest

from siteatlas.operators.nearest import nearest_line_join

POINTS = "id long, x double, y double"
LINES = "name string, geometry array<struct<x: double, y: double>>"


def plain_nearest(points, lines):
    """The nearest line of each point, by comparing it with every piece of every line."""
    out = {}
    for i, px, py in points:
        best = None
        k = math.cos(math.radians(py)) if py is not None else 1
        for name, line in lines:
            line = [v for v in line or [] if None not in v]
            for (ax, ay), (bx, by) in zip(line, line[1:] or line):
                if px is None or py is None:
                    continue
                dx, dy, ox, oy = (bx - ax) * k, by - ay, (px - ax) * k, py - ay
                t = min(max((ox * dx + oy * dy) / (dx * dx + dy * dy), 0), 1) if dx or dy else 0
                found = (round(math.hypot(ox - t * dx, oy - t * dy), 9), name)
                best = min(best or found, found)
        out[i] = best
    return out


@pytest.mark.parametrize("broadcast", [True, False])
def test_nearest_line_equals_comparing_all(spark, broadcast):
    rng = random.Random(1)
    lines = []
    for i in range(150):
        ax, ay = -87.7 + rng.random() / 5, 41.8 + rng.random() / 5
        lines.append((f"s{i % 120:03}", [(ax, ay), (ax + rng.gauss(0, .01), ay + rng.gauss(0, .01)), (ax, ay + .02)][:rng.randint(1, 3)]))
    # A line across a continent, lines drawn twice, missing vertices and empty lines.
    lines += [("long", [(-120.0, 30.0), (-70.0, 47.0)]), ("twin", lines[0][1]), ("gap", [(-87.6, None), (-87.61, 41.9)]), ("none", None), ("empty", [])]
    points = [(i, -87.75 + rng.random() * .3, 41.75 + rng.random() * .3) for i in range(300)]
    points += [(900, 0.0, 0.0), (901, 179.9, -89.9), (902, None, 41.9), (903, -87.6, None), (904, -87.65, 41.9), (905, -87.65, 41.9)]
    limits = {} if broadcast else {"max_broadcast_rows": 0, "max_broadcast_edges": 0, "hot_cell_points": 1}
    got = nearest_line_join(spark.createDataFrame(points, POINTS), "x", "y", spark.createDataFrame(lines, LINES), ["name"], **limits)
    want = plain_nearest(points, lines)
    found = {r.id: r for r in got.collect()}
    assert got.columns == ["id", "x", "y", "name", "distance"] and len(found) == len(points)
    for i, expected in want.items():
        distance, name = expected or (None, None)
        assert (found[i].name, found[i].distance) == (name, pytest.approx(distance, abs=2e-9) if expected else None), i


def test_no_lines_and_no_points(spark):
    points, lines = spark.createDataFrame([(1, 0.0, 0.0)], POINTS), spark.createDataFrame([("a", [(1.0, 1.0)])], LINES)
    assert nearest_line_join(points, "x", "y", lines.limit(0), ["name"]).collect()[0].name is None
    assert nearest_line_join(points.limit(0), "x", "y", lines, ["name"]).count() == 0
