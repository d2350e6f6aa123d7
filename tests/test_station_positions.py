"""Recovered positions and sums around permits, against plain Python."""

from math import hypot

import numpy as np
import pytest

from permitmap.functions import coords as C
from permitmap.operators.nearby import sums_within
from permitmap.plans import well_permits
from permitmap.plans import station_positions as P
from permitmap.sources.tables import load_sources


def test_sums_within_a_distance(spark):
    pick = np.random.default_rng(1)
    crowd = np.array([500_000.0, 3_300_000.0]) + pick.normal(0, 400, (1500, 2))
    spread = np.array([500_000.0, 3_300_000.0]) + pick.uniform(-8000, 8000, (400, 2))
    xy = np.vstack([crowd, spread, crowd[:20], crowd[:20]])
    partners = [(float(x), float(y), int(i % 50)) for i, (x, y) in enumerate(xy)]
    points = [(i, float(x), float(y)) for i, (x, y) in enumerate(np.vstack([crowd[:200], spread[:100]]))] + [(900, None, 1.0), (901, 1.0, 1.0)]
    amounts = np.array([p[2] for p in partners])
    for crowded in (4, 32):
        got = {r["id"]: (r["partners"], r["gpd"]) for r in sums_within(
            spark.createDataFrame(points, "id long, x double, y double"), spark.createDataFrame(partners, "x double, y double, gpd long"), "id", "gpd", 1000.0, crowded).collect()}
        for i, x, y in points[:-2]:
            near = np.hypot(xy[:, 0] - x, xy[:, 1] - y) <= 1000
            assert got.pop(i) == (near.sum(), amounts[near].sum())
        assert not got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_positions(spark, data_root, folder):
    location = f"{data_root}/{folder}"
    src = load_sources(spark, location)
    labels = {r["tp_id"]: r["tp_dsc"] for r in src["ref_codes"].collect()}

    def fits(label, x, y):
        if label not in C.FORMATS or x is None or y is None:
            return False
        (x0, x1), (y0, y1) = {"DD": ((-89.3, -82), (28.1, 32.4)), "DMS": ((-891800, -820000), (280600, 322400)), "UTM": ((278384, 970683), (3113692, 3592337))}[label]
        return x0 < (-x if label == "DMS" else x) < x1 and y0 < y < y1

    firsts, applied = {r["cur_id"]: r["stn_id"] for r in well_permits.first_station_per_project(spark, location).collect()}, {}
    for r in sorted(src["reg_proj"].collect(), key=lambda r: r["cur_id"]):
        if fits(labels.get(r["wp_crdnt_cd"]), r["wp_long_no"], r["wp_lat_no"]):
            applied.setdefault(firsts.get(r["cur_id"]), r["cur_id"])
    listed = {r["wi_id"] for r in src["well_inv"].collect() if fits("DMS", r["longitude"], r["latitude"])}
    want = {}
    for r in src["stn"].collect():
        label = labels.get(r["crdnt_cd"])
        if not fits(label, r["long_no"], r["lat_no"]):
            want[r["stn_id"]] = (
                "salvage" if label is None and any(fits(f, r["long_no"], r["lat_no"]) for f in C.FORMATS)
                else "original" if fits(label, r["org_long_no"], r["org_lat_no"])
                else "application" if r["stn_id"] in applied else "inventory" if r["wi_id"] in listed else None)
    found = {r["stn_id"]: r for r in P.station_position_recovery(spark, location).collect()}
    assert {k: r["source"] for k, r in found.items()} == want
    assert {"salvage", "original", "application", None} <= set(want.values())
    assert all((r["shape_x"] is None) == (r["source"] is None) and (r["shape_x"] is None or 200_000 < r["shape_x"] < 1_000_000) for r in found.values())
    entries = {r["wi_id"]: (r["shape_x"], r["shape_y"]) for r in P.locate(src["well_inv"], "longitude", "latitude", None, fixed_format=C.DMS).collect()}
    links = {r["stn_id"]: r["wi_id"] for r in src["stn"].collect()}
    for k, r in found.items():
        if r["source"] == "inventory":
            assert (r["shape_x"], r["shape_y"]) == entries[links[k]]
