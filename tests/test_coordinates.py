"""Column-level rules: DMS conversion, routing, statuses, permit numbers, flags."""

import pytest

from permitmap.functions import coords as C
from permitmap.functions import geometry as G
from permitmap.functions.codes import flag, location_code, location_method, with_permit_number_parts


def _one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_dms_examples(spark):
    rows = [(871909.15,), (303802.58,), (-873000.0,), (306000.0,), (2000001.0,), (None,), (2000000.0,)]
    out = [r[0] for r in _one(spark, rows, "v double", C.dms_to_degrees("v"))]
    assert out[0] == pytest.approx(87.31920833, abs=5e-9)
    assert out[1] == pytest.approx(30.63405, abs=1e-9)
    assert out[2] == pytest.approx(-87.5)
    assert out[3] == pytest.approx(31.0)
    assert out[4] is None and out[5] is None
    assert out[6] == pytest.approx(200.0)


def test_route_bounds_are_exclusive_and_labels_exact(spark):
    rows = [
        ("DD", -84.0, 30.0), ("DD", -82.0, 30.0), ("DD", -89.3, 30.0), ("DD", None, 30.0),
        ("DMS", 841500.0, 301000.0), ("DMS", -841500.0, 301000.0), ("DMS", 820000.0, 301000.0),
        ("UTM", 500000.0, 3300000.0), ("UTM", 970683.0, 3300000.0), ("utm", 500000.0, 3300000.0),
        (None, -84.0, 30.0), ("Other/Unknown", -84.0, 30.0), ("DD", float("nan"), 30.0),
    ]
    out = [r[0] for r in _one(spark, rows, "label string, x double, y double", C.route("label", "x", "y"))]
    assert out == ["DD", None, None, None, "DMS", None, None, "UTM", None, None, None, None, None]


def test_axis_statuses(spark):
    rows = [
        ("DD", -90.0, 30.0), ("DD", -81.0, 33.0), ("DD", -82.0, 28.1), ("DMS", 900000.0, 270000.0),
        ("UTM", None, None), (None, -84.0, 30.0), ("Other/Unknown", 1.0, None), ("DMS", 850000.0, 300000.0),
    ]
    df = spark.createDataFrame(rows, "label string, x double, y double")
    out = df.withColumns(C.grade_columns("label", "x", "y")).select(
        "status_longitude", "status_latitude", "status_ll", C.format_status("label")).collect()
    assert [tuple(r) for r in out] == [
        ("Invalid: Too small", "Valid", "Invalid", "Valid"),
        ("Invalid: Too large", "Invalid: Too large", "Invalid", "Valid"),
        ("Valid", "Valid", "Valid", "Valid"),          # on the bounds: valid but unlocated
        ("Invalid: Too small", "Invalid: Too small", "Invalid", "Valid"),
        ("Missing", "Missing", "Missing", "Valid"),
        ("Invalid: Unknown coord code", "Invalid: Unknown coord code", "Invalid", "Missing"),
        ("Invalid: Unknown coord code", "Missing", "Invalid", "Invalid"),
        ("Valid", "Valid", "Valid", "Valid"),
    ]


def test_infer_format_and_legacy_rule(spark):
    rows = [(-84.0, 30.0), (841500.0, 301000.0), (500000.0, 3300000.0), (1.0, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    fixed = [r[0] for r in df.select(C.infer_format("x", "y")).collect()]
    legacy = [r[0] for r in df.select(C.infer_format("x", "y", legacy=True)).collect()]
    assert fixed == ["DD", "DMS", "UTM", "Invalid"]
    assert legacy == ["DD", "DMS", "Invalid", "Invalid"]


def test_permit_number_examples(spark):
    rows = [("GEN-033-12345-1",), ("A-B-C-D-E",), ("A-B-C",), ("ABC",), ("A--C-",), (None,)]
    out = [tuple(r) for r in with_permit_number_parts(spark.createDataFrame(rows, "n string"), "n").drop("n").collect()]
    assert out == [
        ("GEN", "033", "12345", "1"), ("A", "B", "C", "D-E"), ("A", "B", None, "A-B-C"),
        (None, None, None, "ABC"), ("A", None, "C", None), (None, None, None, None),
    ]


def test_permit_number_part_too_wide_fails(spark):
    df = spark.createDataFrame([("A-B-123456789-1",)], "n string")
    with pytest.raises(Exception, match="longer than 8"):
        with_permit_number_parts(df, "n").collect()


def test_bearing_examples(spark):
    rows = [(0.0, 1.0), (1.0, 0.0), (0.0, -1.0), (-1.0, 0.0), (3.0, 4.0), (-1.0, 1000.0), (0.0, 0.0)]
    df = spark.createDataFrame([(0.0, 0.0, dx, dy) for dx, dy in rows], "x0 double, y0 double, x1 double, y1 double")
    out = df.select(G.bearing("x0", "y0", "x1", "y1"), G.distance("x0", "y0", "x1", "y1")).collect()
    assert [r[0] for r in out] == [0, 90, 180, 270, 37, 360, None]
    assert out[4][1] == pytest.approx(5.0)


def test_movement_status(spark):
    rows = [(1.0, 1.0, 1.0, 1.0), (None, None, None, None), (1.0, 1.0, None, None), (None, None, 1.0, 1.0),
            (1.0, 1.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "xo double, yo double, xn double, yn double")
    out = [r[0] for r in df.select(G.movement_status("xo", "yo", "xn", "yn")).collect()]
    assert out == ["Same", "Missing: Both", "Missing: New", "Missing: Old", "Moved"]


def test_flags_and_recodes(spark):
    df = spark.createDataFrame([(0, "gps3s"), (1, "Digitize"), (5, "MAP"), (None, "LIDAR"), (8, None)],
                               "c bigint, m string")
    out = [tuple(r) for r in df.select(flag("c"), flag("c", null_as="No"), location_method("m"),
                                       location_code("c")).collect()]
    assert out == [
        ("No", "No", "GPS", "Other"), ("Yes", "Yes", "Digitize", "GIS"), ("Unknown", "Unknown", "Other", "Other"),
        ("Unknown", "No", None, None), ("Unknown", "Unknown", None, "GIS"),
    ]
