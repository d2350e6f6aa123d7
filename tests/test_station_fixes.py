"""The nearest well against brute force, and format codes that bring stations back."""

import random

import numpy as np

from permitmap.operators.nearest import nearest
from permitmap.plans import coordinates, station_fixes
from permitmap.plans.well_permits import well_permit_refresh
from permitmap.sources.snapshot import LayerStore
from permitmap.sources.tables import load_sources


def _check(found, points, partners):
    """Every point has a partner within 2 mm of the smallest distance, the smallest id among those."""
    ids = np.array([p[0] for p in partners])
    at = np.array([p[1:] for p in partners], float)
    assert sorted(r[0] for r in found) == sorted(p[0] for p in points)
    where = {p[0]: np.array(p[1:], float) for p in points}
    for point, partner, distance in found:
        all_distances = np.hypot(*(at - where[point]).T)
        assert partner == ids[all_distances <= all_distances.min() + 0.002].min()
        assert abs(distance - all_distances.min()) <= 0.002


def test_nearest_in_crowds_and_far_away(spark):
    rnd = random.Random(4)
    partners = [(i, 500_000 + rnd.gauss(0, 30), 3_300_000 + rnd.gauss(0, 30)) for i in range(500)]
    partners += [(1000 + i, rnd.uniform(300_000, 900_000), rnd.uniform(3_150_000, 3_550_000)) for i in range(40)]
    partners += [(2000, *partners[3][1:]), (2001, *partners[510][1:]), (2, partners[510][1] + 0.001, partners[510][2])]
    points = [(i, 500_000 + rnd.gauss(0, 3000), 3_300_000 + rnd.gauss(0, 3000)) for i in range(150)]
    points += [(200 + i, rnd.uniform(280_000, 960_000), rnd.uniform(3_120_000, 3_590_000)) for i in range(100)]
    points += [(400 + i, *partners[i][1:]) for i in range(0, 540, 60)]
    near = nearest(spark.createDataFrame([*points, (999, None, None)], "p long, x double, y double"),
                   spark.createDataFrame([*partners, (1, None, 5.0)], "w long, x double, y double"), "p", "w", crowded=8)
    _check([tuple(r) for r in near.collect()], points, partners)


def test_nearest_without_partners(spark):
    points = spark.createDataFrame([(1, 5e5, 3.3e6)], "p long, x double, y double")
    assert nearest(points, spark.createDataFrame([], "w long, x double, y double"), "p", "w").count() == 0


def test_salvaged_stations_are_located_again(spark, sf001, tmp_path):
    root = str(tmp_path / "layers")
    fixed = {r.stn_id: r for r in station_fixes.station_format_salvage(spark, sf001, root).collect()}
    src = load_sources(spark, sf001)
    table = LayerStore(spark, root).read("stn")
    assert table.schema == src["stn"].schema and table.drop("crdnt_cd").exceptAll(
        load_sources(spark, sf001, cleaned=False)["stn"].drop("crdnt_cd")).count() == 0
    after = src.with_table("stn", table)

    def located(sources):
        return {r.stn_id: (r.shape_x, r.shape_y) for r in coordinates.route_stations(sources).where("shape_x IS NOT NULL").collect()}

    before, now = located(src), located(after)
    assert fixed and now == before | {k: (r.shape_x, r.shape_y) for k, r in fixed.items()} and not before.keys() & fixed.keys()
    layer = well_permit_refresh(spark, sf001, root)
    used = {r.stn_id for r in layer.select("stn_id").distinct().collect()}
    assert {k for k, r in fixed.items() if r.permits} == fixed.keys() & used
