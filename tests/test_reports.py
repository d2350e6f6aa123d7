"""Queries without reference SQL, checked against brute force or exact values."""

import math

import numpy as np
from pyspark.sql import functions as F

from permitmap.plans import coordinates, refresh, reports, well_permits
from test_spatial import _contains


def test_points_in_basins_brute_force(spark, sf001):
    got = {(r.stn_id, r.basin_id) for r in coordinates.points_in_basins(spark, sf001).collect()}
    basins = [(r.basin_id, [[(p.x, p.y) for p in ring] for ring in r.shape])
              for r in spark.read.parquet(f"{sf001}/basins.parquet").collect()]
    pts = coordinates.coordinate_routing(spark, sf001).where("route IS NOT NULL").collect()
    want = {(p.stn_id, b) for p in pts for b, rings in basins if _contains(p.shape_x, p.shape_y, rings)}
    assert got == want and got


def _rank_ok(values, q, v, tol=0.01):
    values = np.sort(np.asarray(values))
    n = len(values)
    ranks = np.nonzero(values == v)[0] + 1
    return any(abs(r - q * n) <= tol * n for r in ranks)


def test_move_distance_quantiles_within_rank_error(spark, sf001):
    rows = well_permits.move_distance_quantiles(spark, sf001).collect()
    moves = [r.diag_move_distance for r in well_permits.well_movement(spark, sf001).collect()
             if r.diag_move_distance is not None and r.diag_move_distance > 0]
    assert {r.q for r in rows} == {0.5, 0.9, 0.99}
    for r in rows:
        assert r.moved == len(moves)
        assert _rank_ok(moves, r.q, r.distance)


def test_allocation_quantiles_within_rank_error(spark, sf001):
    rows = reports.allocation_quantiles_by_use(spark, sf001).collect()
    alloc = spark.read.parquet(f"{sf001}/proj_alloc.parquet").where("alloc_qty IS NOT NULL")
    codes = spark.read.parquet(f"{sf001}/ref_codes.parquet")
    joined = alloc.join(codes, alloc.use_lvl_1_tp_cd == codes.tp_id, "left").select(
        F.col("tp_dsc").alias("water_use"), "alloc_qty").collect()
    groups = {}
    for r in joined:
        groups.setdefault(r.water_use, []).append(r.alloc_qty)
    assert {r.water_use for r in rows} == set(groups)
    for r in rows:
        assert r.rows == len(groups[r.water_use])
        assert _rank_ok(groups[r.water_use], r.q, r.alloc_qty)


def test_movement_lines_follow_the_segments(spark, sf001):
    from permitmap.plans.well_permits import build_diagnostics, build_movement_lines, build_movement_segments
    from permitmap.sources.checkpoints import materialize
    from permitmap.sources.tables import load_sources

    segments = materialize(build_movement_segments(build_diagnostics(load_sources(spark, sf001))))
    lines = {r.row_id: r.line for r in build_movement_lines(segments).collect()}
    segs = segments.collect()
    assert set(lines) == {s.row_id for s in segs}
    for s in segs:
        line = lines[s.row_id]
        assert (line[0].x, line[0].y) == (s.x_old, s.y_old)
        assert (line[-1].x, line[-1].y) == (s.x_new, s.y_new)
        length = math.hypot(s.x_new - s.x_old, s.y_new - s.y_old)
        steps = [math.hypot(b.x - a.x, b.y - a.y) for a, b in zip(line, line[1:])]
        assert sum(steps) >= length - 1e-6
        assert sum(steps) <= length * 1.001 + 1e-3
        assert len(line) == max(1, math.ceil(length / 1000)) + 1


def test_movement_lines_of_any_length(spark):
    from permitmap.plans.well_permits import build_movement_lines

    moves = spark.createDataFrame(
        [(1, 500000.0, 3300000.0, 500000.0, 3500000.0), (2, 600000.0, 3400000.0, 600000.0 + 1e-9, 3400000.0)],
        "row_id long, x_old double, y_old double, x_new double, y_new double")
    lines = {r.row_id: r for r in build_movement_lines(moves).collect()}
    assert lines[1].vertex_count == len(lines[1].line) == 201
    assert all(abs(p.x - 500000.0) < 1e-3 for p in lines[1].line)
    assert max(b.y - a.y for a, b in zip(lines[1].line, lines[1].line[1:])) < 1001
    assert [(p.x, p.y) for p in lines[2].line] == [(600000.0, 3400000.0), (600000.0 + 1e-9, 3400000.0)]


def test_movement_relates_join_lines_to_their_points(spark, sf001):
    from permitmap.plans.well_permits import movement_relates, movement_segments

    rows = movement_relates(spark, sf001).collect()
    assert len(rows) == movement_segments(spark, sf001).count() > 0
    assert all(r.starts_at_old and r.ends_at_new and r.cardinality == "one-to-one" for r in rows)


def test_object_ids_unique_per_site(spark, sf001):
    out = refresh.object_id_assignment(spark, sf001)
    n = spark.read.parquet(f"{sf001}/proj_site.parquet").count()
    assert out.count() == n
    assert out.select("objectid").distinct().count() == n
    assert out.where("objectid IS NULL").count() == 0


def test_key_sorted_layout_reports_every_lookup_column(spark, sf001, tmp_path):
    rows = {(r.layer, r.key): r for r in refresh.key_sorted_layout(spark, sf001, str(tmp_path / "layout")).collect()}
    assert set(rows) == {("well_inventory", "wi_id"), ("well_inventory", "state_id"), ("well_permit", "permit_number"), ("well_permit", "fluwid"),
                         *(("well_permit_export", k) for k in ("row_id", "permit_number", "fluwid"))}
    assert all(1 <= r.files_per_value <= r.most_files <= r.files for r in rows.values())
    assert rows["well_permit_export", "row_id"].most_files == 1
