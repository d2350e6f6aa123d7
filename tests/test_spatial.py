"""Point-in-polygon join against a brute-force ray cast, on made-up polygons:
concave, with a hole, overlapping, closed and unclosed rings, points on edges
and vertices."""

import math
import random

from permitmap.operators.spatial import points_in_polygons, polygon_strips

POLYGONS = [
    (1, [[(0, 0), (10, 0), (10, 10), (5, 4), (0, 10)]]),                     # concave, unclosed
    (2, [[(20, 0), (40, 0), (40, 20), (20, 20), (20, 0)],                     # closed outer ring
         [(25, 5), (35, 5), (35, 15), (25, 15)]]),                            # hole
    (3, [[(5, 5), (30, 5), (30, 8), (5, 8)]]),                                # overlaps 1 and 2
]


def _on_segment(px, py, a, b):
    (x1, y1), (x2, y2) = a, b
    cross = (px - x1) * (y2 - y1) - (py - y1) * (x2 - x1)
    return abs(cross) < 1e-9 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def _inside(px, py, ring):
    n, c = len(ring), False
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if (y1 > py) != (y2 > py) and px < x1 + (x2 - x1) * (py - y1) / (y2 - y1):
            c = not c
    return c


def _contains(px, py, rings):
    for ring in rings:
        for i in range(len(ring)):
            if _on_segment(px, py, ring[i], ring[(i + 1) % len(ring)]):
                return True
    return _inside(px, py, rings[0]) and not any(_inside(px, py, r) for r in rings[1:])


def test_points_in_polygons_matches_brute_force(spark):
    rnd = random.Random(5)
    pts = [(i, rnd.uniform(-2, 42), rnd.uniform(-2, 22)) for i in range(600)]
    # edges, vertices, the hole's edge and the concave notch
    pts += [(1000, 10.0, 5.0), (1001, 5.0, 4.0), (1002, 25.0, 10.0), (1003, 0.0, 0.0), (1004, 20.0, 10.0),
            (1005, 5.0, 6.0), (1006, 30.0, 10.0), (1007, None, None)]
    points = spark.createDataFrame(pts, "pid int, shape_x double, shape_y double")
    polys = spark.createDataFrame(
        [(pid, [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]) for pid, rings in POLYGONS],
        "basin_id int, shape array<array<struct<x:double,y:double>>>",
    )
    got = {(r.pid, r.basin_id) for r in points_in_polygons(points, polys, ["basin_id"], height=7.0).collect()}
    want = {(pid, bid) for pid, x, y in pts if x is not None for bid, rings in POLYGONS if _contains(x, y, rings)}
    assert got == want
    assert (1002, 2) in got and (1006, 2) not in got and (1001, 1) in got


def test_detailed_polygon_broadcast_or_not(spark):
    """A jagged outline of 4,000 vertices, joined both ways."""
    rnd = random.Random(8)
    ring = []
    for i in range(4000):
        turn, radius = 2 * math.pi * i / 4000, rnd.uniform(30_000, 50_000)
        ring.append((500_000 + radius * math.cos(turn), 3_300_000 + radius * math.sin(turn)))
    points = [(i, rnd.uniform(445_000, 555_000), rnd.uniform(3_245_000, 3_355_000)) for i in range(400)]
    points += [(1000 + i, *ring[i]) for i in range(0, 4000, 500)]
    df = spark.createDataFrame(points, "pid int, shape_x double, shape_y double")
    polygon = spark.createDataFrame(
        [(1, [[{"x": x, "y": y} for x, y in ring]]), (2, None), (3, [])], "basin_id int, shape array<array<struct<x:double,y:double>>>")
    want = {pid for pid, x, y in points if _contains(x, y, [ring])}
    assert 0 < len(want) < len(points)
    for max_bytes in (1 << 28, 0):
        found = points_in_polygons(df, polygon, ["basin_id"], max_bytes=max_bytes)
        assert ("BroadcastHashJoin" in found._jdf.queryExecution().toString()) == (max_bytes > 0)
        assert sorted((r.pid, r.basin_id) for r in found.collect()) == sorted((pid, 1) for pid in want)
    strips = polygon_strips(polygon, ["basin_id"])
    assert max(len(r["__edges"][0]) for r in strips.collect()) < 1000
