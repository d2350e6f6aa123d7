"""Transverse Mercator: published check values, round trips, symmetry and an
independently integrated meridian arc."""

import math

import numpy as np
import pytest

from permitmap.functions.projection import UTM16N, with_projected, with_unprojected

CHECKS = [
    (-87.0, 30.0, 500000.000, 3318785.352),
    (-84.28, 30.44, 761220.793, 3370685.412),
    (-82.1, 28.2, 981214.676, 3129096.732),
    (-89.2, 32.3, 292855.696, 3575814.917),
    (-87.31920833333333, 30.63405, 469410.611, 3389090.049),
]


def _project(spark, pts):
    df = spark.createDataFrame(pts, "lon double, lat double")
    return with_projected(df, "lon", "lat", "x", "y").select("x", "y").collect()


def test_check_values(spark):
    out = _project(spark, [(lo, la) for lo, la, _, _ in CHECKS])
    for (_, _, x, y), r in zip(CHECKS, out):
        assert r.x == pytest.approx(x, abs=1e-3)
        assert r.y == pytest.approx(y, abs=1e-3)


def test_null_degrees_give_null_metres(spark):
    out = _project(spark, [(None, 30.0), (-84.0, None)])
    assert all(r.x is None and r.y is None for r in out)


def test_round_trip_across_envelope(spark):
    lons = np.linspace(-89.29, -82.01, 25)
    lats = np.linspace(28.11, 32.39, 25)
    pts = [(float(a), float(b)) for a in lons for b in lats]
    df = spark.createDataFrame(pts, "lon double, lat double")
    df = with_projected(df, "lon", "lat", "x", "y")
    df = with_unprojected(df, "x", "y", "lon2", "lat2")
    worst = df.selectExpr("max(abs(lon - lon2))", "max(abs(lat - lat2))").first()
    assert worst[0] < 1e-9 and worst[1] < 1e-9


def test_symmetric_about_central_meridian(spark):
    out = _project(spark, [(-87.0 - 2.5, 31.0), (-87.0 + 2.5, 31.0)])
    assert out[0].y == pytest.approx(out[1].y, abs=1e-6)
    assert out[0].x - 500000.0 == pytest.approx(500000.0 - out[1].x, abs=1e-6)


def test_meridian_arc_matches_numerical_integration(spark):
    a = UTM16N.a
    f = 1.0 / UTM16N.inv_f
    e2 = f * (2 - f)
    phi = np.linspace(0.0, math.radians(30.0), 200001)
    m = a * (1 - e2) / (1 - e2 * np.sin(phi) ** 2) ** 1.5
    arc = float(np.sum((m[1:] + m[:-1]) / 2 * np.diff(phi)))
    out = _project(spark, [(-87.0, 30.0)])
    assert out[0].y == pytest.approx(UTM16N.k0 * arc, abs=1e-3)
