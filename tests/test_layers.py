"""Layer jobs on the sf0.01 tables: declared columns, the legacy laws, subsets,
width failures and object ids."""

import pytest
from pyspark.sql import functions as F
from permitmap.plans import  refresh, well_permits
from permitmap.sources import layers as L
from permitmap.sources.snapshot import LayerStore
from permitmap.sources.tables import load_sources


@pytest.fixture(scope="module")
def src(spark, sf001):
    return load_sources(spark, sf001)


def _rows(df, drop=("objectid",)):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def _stations_and_rows(df, station):
    """Rows without their object id, each behind its station's id."""
    return sorted(((int(r[station]), tuple(r)) for r in df.drop("objectid").collect()), key=repr)


def test_width_report_lists_one_violation_planted_per_layer(src):
    from permitmap.plans.reports import build_width_violations

    wide = {
        "reg_proj": ("full_app_no", F.lit("TOOWIDEPART-001-1-1")),     # every project's first part has 11 characters
        "well_inv": ("well_name", F.when(F.col("wi_id") % 2 == 0, "w" * 51)),
    }
    bad = src
    for table, (column, value) in wide.items():
        bad = bad.with_table(table, src[table].withColumn(column, value))
    found = {(r.layer, r.column_name) for r in build_width_violations(bad).select("layer", "column_name").distinct().collect()}
    assert {("erp_site", "permit_type"), ("reg_station", "permit_type"), ("well_inventory", "well_name")} <= found


def test_values_that_the_declared_type_changes_are_reported(spark):
    spec = L.LayerSpec("wells", (L.Field("name", "string", 3), L.Field("depth", "double"), L.Field("code", "bigint"), L.Field("share", "bigint")))
    rows = [("a", 2**53, "12", 1.0), ("b", 2**53 + 1, "x", 1.5), ("c", None, None, None), ("long", 1, " 7 ", float("nan"))]
    df = spark.createDataFrame(rows, "name string, depth bigint, code string, share double")
    found = {(r.row_key, r.column_name): (r.width, r.value) for r in L.width_violations(df, spec, "name").collect()}
    assert found == {
        ("b", "depth"): (None, "9007199254740993"), ("b", "code"): (None, "x"), ("b", "share"): (None, "1.5"),
        ("long", "name"): (3, "long"), ("long", "code"): (None, " 7 "), ("long", "share"): (None, "NaN")}


def test_well_permit_degrees_round_trip(src):
    projects = well_permits.permit_projects(src).where("route IN ('DD', 'DMS')").collect()
    for r in projects:
        lon = r.diag_raw_longitude if r.route == "DD" else None
        if lon is not None:
            assert abs(r.longitude - lon) <= 1e-8 + 1e-12
            assert abs(r.latitude - r.diag_raw_latitude) <= 1e-8 + 1e-12


def test_refresh_all_layers_publishes_eight_layers(spark, sf001, tmp_path):
    out = {r.layer: r.rows for r in refresh.refresh_all_layers(spark, sf001, str(tmp_path / "s")).collect()}
    assert set(out) == set(refresh.PUBLISHED_LAYERS)
    src = load_sources(spark, sf001)
    assert out["well_inventory"] == src["well_inv"].count()
    store = LayerStore(spark, str(tmp_path / "s"))
    assert store.read("erp_site").columns == L.ERP_SITE.columns
