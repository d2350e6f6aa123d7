"""The stored lineage catalog: no lost edits, no shared ids, keys that hold after a repair."""

import threading

import pytest
from pyspark.sql import functions as F

from permitmap.operators import lineage as LG
from permitmap.plans import lineage_catalog as LC
from permitmap.sources.tables import load_sources
from permitmap.sources.versions import CommitConflict, VersionedTables

COLS = "col_id long, stage string, owner_name string, table_name string, column_name string, description string, comments string"
EDITS = "col_id long, new_col_id long, owner_name string, table_name string, column_name string, description string, comments string"


@pytest.fixture
def store(spark, tmp_path):
    made = VersionedTables(spark, str(tmp_path / "catalog"))
    rows = [(i, "source", "O", "T", f"C{i}", None, None) for i in range(1, 41)]
    made.commit(0, {"lineage_cols": spark.createDataFrame(rows, COLS).repartitionByRange(4, "col_id")})
    return made


def test_batches_registered_at_once_never_share_an_id(spark, store):
    def register(n):
        LC.register_batch(store, spark.createDataFrame([(None, "target", "o", "t", f"n{n}_{i}", None, None) for i in range(5)], COLS))

    threads = [threading.Thread(target=register, args=(n,)) for n in range(3)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    rows = store.read("lineage_cols").collect()
    assert len(rows) == len({r["col_id"] for r in rows}) == 55
    assert {r["column_name"] for r in rows if r["stage"] == "target"} == {f"N{n}_{i}" for n in range(3) for i in range(5)}
    with pytest.raises(Exception, match="may not carry an id: 7"):
        LC.register_batch(store, spark.createDataFrame([(7, "target", "o", "t", "c", None, None)], COLS))
    assert store.latest() == 4


def test_edits_rewrite_only_the_files_they_touch(spark, store):
    before = set(store.files(1)["lineage_cols"])
    version = LC.apply_edits(store, spark.createDataFrame([(3, 3, None, "new", None, "said", None), (99, None, "X", None, None, None, None)], EDITS))
    rows = {r["col_id"]: tuple(r)[2:6] for r in store.read("lineage_cols").collect()}
    assert len(rows) == 40 and rows[3] == ("O", "NEW", "C3", "said") and rows[4] == ("O", "T", "C4", None)
    assert len(before & set(store.files(version)["lineage_cols"])) == len(before) - 1
    with pytest.raises(Exception, match="edited more than once: 5"):
        LC.apply_edits(store, spark.createDataFrame([(5, None, "A", None, None, None, None), (5, None, None, "B", None, None, None)], EDITS))
    with pytest.raises(Exception, match="may not change: 5"):
        LC.apply_edits(store, spark.createDataFrame([(5, 6, "A", None, None, None, None)], EDITS))
    with pytest.raises(CommitConflict):
        LC.apply_edits(store, spark.createDataFrame([(5, None, "A", None, None, None, None)], EDITS), base=1)
    assert store.latest() == version == 2


def plainly_repaired(cols, maps):
    """The repair's edges, row by row."""
    upper, kept, stage = {}, {}, {}
    for r in sorted(cols, key=lambda r: r["col_id"]):
        names = (r["stage"], *((r[c].upper() if r[c] is not None else None) for c in ("owner_name", "table_name", "column_name")))
        kept[r["col_id"]] = r["col_id"] if None in names else upper.setdefault(names, r["col_id"])
        stage[r["col_id"]] = r["stage"]
    edges = {}
    for r in maps:
        a, b = r["from_id"], r["to_id"]
        if (stage.get(a), stage.get(b)) in (("source", "target"), ("target", "derived")):
            edges[kept[a], kept[b]] = edges.get((kept[a], kept[b]), 0) + 1
    return edges


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_catalog(spark, data_root, tmp_path, folder):
    location, root = f"{data_root}/{folder}", str(tmp_path / "catalog")
    src = load_sources(spark, location, cleaned=False)
    found = {(r["from_id"], r["to_id"]): r["rows"] for r in LC.lineage_catalog_repair(spark, location, root).collect()}
    assert found == plainly_repaired(src["lineage_cols"].collect(), src["lineage_maps"].collect())
    store = VersionedTables(spark, root)
    assert LG.constraint_violations(store.read("lineage_cols"), store.read("lineage_maps")).count() == 0
    aside = store.read("quarantined_maps").agg(F.sum("rows")).first()[0] or 0
    assert sum(found.values()) + aside == src["lineage_maps"].count()
    assert store.read("lineage_cols").count() + store.read("quarantined_cols").count() == src["lineage_cols"].count()
    LC.repair_stored(store)
    assert {(r["from_id"], r["to_id"]): r["rows"] for r in store.read("lineage_maps").collect()} == found
    with pytest.raises(CommitConflict):
        LC.repair_stored(store, base=1)
