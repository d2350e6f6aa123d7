"""Snapshot publishing: runs switch together, a failed run leaves the previous
snapshot current, and readers never see a partial run."""

import pytest
from pyspark.sql import functions as F

from permitmap.sources.snapshot import LayerStore


def test_publish_and_failure_keeps_previous(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    first = store.publish({"a": spark.range(3), "b": spark.range(5)})
    assert store.current_run() == first
    bad = spark.range(4).withColumn("x", F.expr("raise_error('boom')"))
    with pytest.raises(Exception, match="boom"):
        store.publish({"a": spark.range(10), "b": bad})
    assert store.current_run() == first
    assert store.read("a").count() == 3 and store.read("b").count() == 5
    second = store.publish({"a": spark.range(7), "b": spark.range(1)})
    assert store.committed_runs() == [first, second]
    assert store.read("a").count() == 7


def test_derived_layers_read_the_written_master(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    run = store.publish({"m": spark.range(10), "even": lambda written: written("m").where("id % 2 = 0")})
    assert store.read("even", run).count() == 5


def test_layers_stay_readable_after_other_publishes(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    store.publish({"a": spark.range(3), "b": spark.range(5)})
    store.publish({"b": spark.range(6)})
    assert (store.read("a").count(), store.read("b").count()) == (3, 6)
    with pytest.raises(FileNotFoundError):
        store.read("c")


def test_lookups_open_only_matching_files(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    rows = spark.range(900).selectExpr("CAST(id AS DOUBLE) AS permit_number", "CASE WHEN id % 9 > 0 THEN concat('W', id % 300) END AS fluwid", "id AS v")
    store.publish({"well_permit": rows.repartitionByRange(12, "permit_number")})
    files = store.read("well_permit").inputFiles()
    found = store.lookup("well_permit", "fluwid", ["W17", "none"])
    assert sorted(r["v"] for r in found.collect()) == [17, 317, 617]
    assert len(found.inputFiles()) == 3 < len(files)
    assert [r["v"] for r in store.lookup("well_permit", "permit_number", [5]).collect()] == [5]
    assert store.lookup("well_permit", "fluwid", ["none"]).count() == 0
    with pytest.raises(ValueError, match="no lookup column"):
        store.lookup("well_permit", "v", [1])


def test_superseded_runs_are_retired_after_a_grace_period(spark, tmp_path):
    root = str(tmp_path / "store")
    others = LayerStore(spark, root).publish({"a": spark.range(1)})
    store = LayerStore(spark, root)
    first = store.publish({"a": spark.range(2), "b": spark.range(2)})
    second = store.publish({"a": spark.range(3)})
    third = store.publish({"a": spark.range(4)})
    assert store.superseded_runs() == [others, second]
    reader = store.read("a", second)
    assert store.retire() == [] and reader.count() == 3
    assert store.retire(grace_seconds=0) == [second]
    assert store.committed_runs() == [others, first, third]
    assert (store.read("a").count(), store.read("b").count()) == (4, 2)
    assert store.retire(grace_seconds=0) == []


def test_files_hold_compact_blocks_of_the_grid(spark):
    from permitmap.sources import layout

    cells = spark.range(64 * 64).selectExpr("id % 64 AS cell_x", "id DIV 64 AS cell_y")

    def files_per_window(laid_out):
        boxes = [(r[0], r[1], r[2], r[3]) for r in laid_out.groupBy(F.spark_partition_id()).agg(
            F.min("cell_x"), F.max("cell_x"), F.min("cell_y"), F.max("cell_y")).drop("SPARK_PARTITION_ID()").collect()]
        windows = [(x, y) for x in range(0, 54, 3) for y in range(0, 54, 3)]
        return sum(a <= x + 9 and b >= x and c <= y + 9 and d >= y for x, y in windows for a, b, c, d in boxes) / len(windows)

    strips = files_per_window(layout.cluster_by_key(cells, ["cell_x", "cell_y"], 64))
    blocks = files_per_window(layout.cluster_by_grid(cells, partitions=64))
    assert blocks < 0.7 * strips
    odd = spark.createDataFrame([(None, None), (-3, 70_000), (5, 5), (5, 5)], "cell_x long, cell_y long")
    assert sorted(map(str, layout.cluster_by_grid(odd).collect())) == sorted(map(str, odd.collect()))


def test_a_refresh_reads_shared_tables_once(spark, sf001, tmp_path, monkeypatch):
    import os
    import shutil

    from permitmap.plans import refresh

    extracts = str(tmp_path / "extracts")
    shutil.copytree(sf001, extracts)
    os.chmod(extracts, 0o755)  # the copy of a read-only folder is read-only too
    build = refresh.publish_all_layers

    def replaced_meanwhile(src, store):
        for name in refresh.SHARED_TABLES:
            os.rename(f"{extracts}/{name}.parquet", f"{extracts}/{name}.old")
        return build(src, store)

    monkeypatch.setattr(refresh, "publish_all_layers", replaced_meanwhile)
    counts = {r["layer"]: r["rows"] for r in refresh.refresh_all_layers(spark, extracts, str(tmp_path / "layers")).collect()}
    assert set(counts) == set(refresh.PUBLISHED_LAYERS) and all(counts.values())
    from permitmap.sources.checkpoints import checkpoint_dir

    assert not [f for f in os.listdir(checkpoint_dir(spark).removeprefix("file:")) if f.startswith("stage-")]
