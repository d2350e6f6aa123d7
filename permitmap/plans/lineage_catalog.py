"""The stored lineage catalog: registering columns, editing them, repairing its keys.

The catalog's two tables, ``lineage_cols`` and ``lineage_maps``, are kept in versions
(:mod:`permitmap.sources.versions`). Every change is worked out from one version and
committed only if that is still the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.operators import lineage as LG
from permitmap.sources.snapshot import default_store_root, new_run_id
from permitmap.sources.tables import load_sources
from permitmap.sources.versions import CommitConflict, VersionedTables

COLUMNS, EDGES = "lineage_cols", "lineage_maps"
# How often a registration starts anew because other jobs have committed.
ATTEMPTS = 10


def register_batch(store: VersionedTables, batch: DataFrame) -> int:
    """Append new columns to the stored catalog; returns the new version.

    Only the batch is written. Its ids follow the largest one of the version it is added
    to, so batches that are registered at the same time never share an id: the later one
    is worked out again.
    """
    for _ in range(ATTEMPTS):
        base = store.latest()
        fresh = LG.new_columns(store.read(COLUMNS, base), batch)
        try:
            return store.commit(base, {COLUMNS: fresh}, keep={COLUMNS: store.files(base)[COLUMNS]})
        except CommitConflict:
            continue
    raise CommitConflict(f"{ATTEMPTS} other changes of {store.root} came first")


def apply_edits(store: VersionedTables, changes: DataFrame, base: int | None = None) -> int:
    """Apply edits to the stored catalog; returns the new version.

    ``base`` is the version the editors have seen (default: the newest). Only the files
    that hold an edited column are written anew. An id edited twice in one batch, or
    changed, fails the job and leaves the catalog as it was.
    """
    base = store.latest() if base is None else base
    rows = store.read(COLUMNS, base)
    edited = rows.select("col_id", F.element_at(F.split(F.input_file_name(), "/data/"), -1).alias("file")).join(changes.select("col_id"), "col_id", "left_semi")
    touched = {f"data/{r['file']}" for r in edited.select("file").distinct().collect()}
    files = store.files(base)[COLUMNS]
    if not touched:
        return base
    new = LG.update_columns(store.read(COLUMNS, base, only=[f for f in files if f in touched]), changes).select(rows.columns)
    return store.commit(base, {COLUMNS: new}, keep={COLUMNS: [f for f in files if f not in touched]})


def repair_stored(store: VersionedTables, base: int | None = None) -> int:
    """Make the stored catalog's keys hold again; returns the new version.

    Columns and edges change together. Merged columns and edges set aside are kept in
    ``quarantined_cols`` and ``quarantined_maps``, behind those of earlier repairs.
    """
    base = store.latest() if base is None else base
    files = store.files(base)
    tables = LG.repaired(store.read(COLUMNS, base), store.read(EDGES, base))
    return store.commit(base, tables, keep={name: files.get(name, []) for name in tables if name.startswith("quarantined")})


def lineage_catalog_repair(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Store the catalog, repair it, and return its edges with the number of rows behind each."""
    src = load_sources(spark, location, cleaned=False)
    store = VersionedTables(spark, store_root or f"{default_store_root(spark)}/lineage_catalog/{new_run_id()}")
    first = store.commit(store.latest(), {name: src[name] for name in (COLUMNS, EDGES)})
    return store.read(EDGES, repair_stored(store, first)).select("from_id", "to_id", "rows")
