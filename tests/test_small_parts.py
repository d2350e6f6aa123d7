"""Smaller building blocks: dense ids, layer declarations, diagnostic layers."""

from pyspark.sql import functions as F

from permitmap.operators.ids import assign_row_ids
from permitmap.plans import well_permits as W
from permitmap.sources import layers as L
from permitmap.sources.snapshot import LayerStore
from permitmap.sources.tables import load_sources


def test_dense_ids_are_consecutive(spark):
    df = spark.range(1000).repartition(7).withColumn("v", F.col("id") * 2)
    out = assign_row_ids(df, dense=True, start=1).select("objectid").collect()
    assert sorted(r.objectid for r in out) == list(range(1, 1001))


def test_default_ids_are_unique(spark):
    df = spark.range(5000).repartition(9)
    out = assign_row_ids(df)
    assert out.select("objectid").distinct().count() == 5000


def test_ids_by_key_do_not_depend_on_partitions(spark):
    rows = [(i % 7, None if i % 5 == 0 else i % 3, f"v{i % 40}") for i in range(600)]
    df = spark.createDataFrame(rows, "a int, b int, c string")
    found = []
    for partitions, shuffles in ((1, 3), (5, 11), (9, 1)):
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
        found.append(sorted(map(tuple, assign_row_ids(df.repartition(partitions), "id", order_by=["a", "b"]).select("id", "a", "b", "c").collect())))
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert found[0] == found[1] == found[2]
    assert [r[0] for r in found[0]] == list(range(1, 601))
    assert [r[1] for r in found[0]] == sorted(r[1] for r in found[0])


def test_lines_and_points_built_apart_share_their_row_ids(spark, sf001, tmp_path):
    root = str(tmp_path / "layers")
    points = {r["row_id"]: (r["shape_x"], r["shape_y"]) for r in W.diagnostic_point_layers(spark, sf001, root).where("layer = 'old'").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    lines = W.movement_line_layer(spark, sf001, root).select("row_id", "line").collect()
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert lines
    assert all(points[r["row_id"]] == tuple(r["line"][0]) for r in lines)


def test_empty_layers_carry_declared_schemas(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "s"))
    run = L.create_empty_layers(spark, store)
    assert len(L.ALL_LAYERS) == 8
    for name, spec in L.ALL_LAYERS.items():
        df = store.read(name, run)
        assert df.columns == spec.columns and df.count() == 0
    catalog = L.layer_catalog(spark)
    assert catalog.where("layer = 'well_permit' AND field = 'township'").first().width == 3
    assert catalog.select("srid").distinct().first()[0] == L.SRID


def test_diagnostic_layers_and_attribute_copy(spark, sf001):
    diag = W.build_diagnostics(load_sources(spark, sf001)).cache()
    try:
        old = W.geometry_layer(diag, "old")
        assert old.columns[:2] == ["shape_x", "shape_y"]
        assert "diag_shape_old_x" not in old.columns and "diag_status_move" in old.columns
        attrs = W.export_attributes(diag)
        points = {"shape_x", "shape_y", "diag_shape_old_x", "diag_shape_old_y",
                  "diag_shape_salvage_x", "diag_shape_salvage_y"}
        assert not points & set(attrs.columns) and "diag_status_shape" in attrs.columns
        lines = W.build_movement_lines(W.build_movement_segments(diag))
        joined = W.append_attributes(lines, diag)
        assert joined.count() == lines.count()
        assert joined.where("diag_status_move != 'Moved'").count() == 0
    finally:
        diag.unpersist()


def test_published_diagnostic_layers_agree(spark, sf001, tmp_path):
    root = str(tmp_path / "layers")
    points = W.diagnostic_point_layers(spark, sf001, root).cache()
    rows = points.where("layer = 'new'").count()
    assert points.groupBy("row_id").count().where("count <> 3").count() == 0 and rows == points.count() / 3 > 0
    status = {"new": "diag_status_shape", "old": "diag_status_shape_old", "salvage": "diag_status_shape_salvage"}
    for layer, column in status.items():
        assert points.where(f"layer = '{layer}' AND (shape_x IS NOT NULL) <> coalesce({column} = 'Valid', false)").count() == 0
    export = W.diagnostic_attribute_export(spark, sf001, root)
    assert export.count() == rows and not any(c.startswith("shape") for c in export.columns)
    lines = W.movement_line_layer(spark, sf001, root)
    assert lines.count() == export.where("diag_move_distance > 0").count() == lines.where("size(line) >= 2").count()
