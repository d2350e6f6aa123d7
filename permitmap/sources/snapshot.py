"""Full-refresh publishing of layers as snapshot runs.

A :class:`LayerStore` keeps every refresh in its own run directory
(``<root>/runs/<run_id>/<layer>``). A run becomes visible only when its commit
marker (``<root>/_committed/<run_id>``) is created, which happens after every
layer of the run has been written. Readers always resolve the newest committed
run that holds the layer they ask for, so

* a failed or stopped refresh leaves the previous snapshot readable and current;
* several layers published in one run switch together;
* a rerun after a stop writes a fresh run and commits it, so exactly one
  complete snapshot is current and no reader ever sees a mix of two runs.

Layers with declared lookup columns are written sorted by the first of them, together with
an index of the others, whichever job publishes them; :meth:`LayerStore.lookup` then opens
only the files that hold a value.

All file operations go through Hadoop's FileSystem API, so the store works on
HDFS, object stores and local paths alike. :meth:`LayerStore.superseded_runs` lists the runs
that hold no current layer. A store object removes such runs only if it published them
itself (:meth:`LayerStore.retire`); those of other processes are the operator's to delete.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.sources import layout
from permitmap.sources.checkpoints import warehouse_dir
from permitmap.sources.layers import LOOKUP_KEYS

STORE_CONF = "spark.permitmap.store"
# Ending of the name under which a layer's index is stored beside it.
INDEX = "__keys"


def default_store_root(spark: SparkSession) -> str:
    """``spark.permitmap.store`` if set, else ``permitmap_layers`` under the
    warehouse directory."""
    root = spark.conf.get(STORE_CONF, None)
    return root or f"{warehouse_dir(spark)}/permitmap_layers"


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class LayerStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_store_root(spark)).rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        # Runs that this object has published.
        self._published: set[str] = set()

    # ------------------------------------------------------------ paths
    def run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def layer_path(self, run_id: str, layer: str) -> str:
        return f"{self.run_path(run_id)}/{layer}"

    def _marker(self, run_id: str):
        return self._Path(f"{self.root}/_committed/{run_id}")

    # ------------------------------------------------------------ state
    def committed_runs(self) -> list[str]:
        d = self._Path(f"{self.root}/_committed")
        if not self._fs.exists(d):
            return []
        return sorted(st.getPath().getName() for st in self._fs.listStatus(d))

    def current_run(self) -> str | None:
        runs = self.committed_runs()
        return runs[-1] if runs else None

    def run_of(self, layer: str) -> str:
        """The newest committed run that holds the layer."""
        for run in reversed(self.committed_runs()):
            if self._fs.exists(self._Path(self.layer_path(run, layer))):
                return run
        raise FileNotFoundError(f"no committed snapshot of {layer} in {self.root}")

    def read(self, layer: str, run_id: str | None = None) -> DataFrame:
        """The layer in the newest committed run that holds it (or in ``run_id``)."""
        return self.spark.read.parquet(self.layer_path(run_id or self.run_of(layer), layer))

    def lookup(self, layer: str, key: str, values: list, run_id: str | None = None) -> DataFrame:
        """The layer's rows whose ``key`` is one of ``values``, from the files that hold them.

        ``key`` must be one of the layer's declared lookup columns. Only the names of the
        matching files pass through the driver.
        """
        if key not in LOOKUP_KEYS.get(layer, ()):
            raise ValueError(f"{key} is no lookup column of {layer}")
        run = run_id or self.run_of(layer)
        rows = self.read(layer, run)
        wanted = [F.lit(v).cast(rows.schema[key].dataType) for v in values]
        index = self.read(f"{layer}{INDEX}", run).where((F.col("name") == key) & F.col("value").isin(*[w.cast("string") for w in wanted]))
        files = [f"{self.layer_path(run, layer)}/{r['file']}" for r in index.select("file").distinct().collect()]
        return (self.spark.read.schema(rows.schema).parquet(*files) if files else rows.limit(0)).where(F.col(key).isin(*wanted))

    # ---------------------------------------------------------- retiring
    def superseded_runs(self) -> list[str]:
        """Committed runs of which no layer is current any more, oldest first."""
        seen, out = set(), []
        for run in reversed(self.committed_runs()):
            held = {st.getPath().getName() for st in self._fs.listStatus(self._Path(self.run_path(run)))}
            if held <= seen:
                out.append(run)
            seen |= held
        return out[::-1]

    def retire(self, grace_seconds: float = 3600) -> list[str]:
        """Remove this object's own superseded runs; returns their names.

        A run stays for ``grace_seconds`` after the next one was committed, so that readers
        which resolved it before can finish. Its commit marker goes first: should the
        removal of the files fail, no reader finds a half-removed run.
        """
        runs, gone = self.committed_runs(), []
        for run in self.superseded_runs():
            if run not in self._published:
                continue
            following = self._fs.getFileStatus(self._marker(runs[runs.index(run) + 1])).getModificationTime() / 1000
            if time.time() - following >= grace_seconds:
                self._fs.delete(self._marker(run), False)
                self._fs.delete(self._Path(self.run_path(run)), True)
                self._published.discard(run)
                gone.append(run)
        return gone

    # ------------------------------------------------------------ writing
    def publish(
        self,
        layers: dict[str, DataFrame | Callable[[Callable[[str], DataFrame]], DataFrame]],
        layouts: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
        run_id: str | None = None,
        write_options: dict[str, dict[str, str]] | None = None,
        parallel: int = 4,
    ) -> str:
        """Write every layer of one run, then commit the run.

        A value may be a DataFrame or a function that receives a reader of the
        layers already written in this run (so derived layers read the written
        master instead of recomputing it). ``layouts`` optionally re-clusters a
        layer before it is written; layers with declared lookup columns are sorted and
        indexed by them. Any failure leaves the run uncommitted and is
        re-raised; the previously committed run stays current.
        """
        run = run_id or new_run_id()
        layouts = layouts or {}

        def written(name: str) -> DataFrame:
            return self.spark.read.parquet(self.layer_path(run, name))

        def write(name: str, value) -> None:
            df = value(written) if callable(value) else value
            keys = [k for k in LOOKUP_KEYS.get(name, ()) if k in df.columns]
            if name in layouts:
                df = layouts[name](df)
            elif keys:
                df = layout.sort_within_files(df, keys[:1])
            options = layout.bloom_options(keys) | (write_options or {}).get(name, {})
            df.write.mode("errorifexists").options(**options).parquet(self.layer_path(run, name))

        def index(name: str) -> None:
            layer = written(name)
            keys = tuple(k for k in LOOKUP_KEYS.get(name, ()) if k in layer.columns)
            if keys:
                layout.key_files(layer, keys).write.options(**layout.bloom_options(["value"])).parquet(self.layer_path(run, name + INDEX))

        # Independent layers are written as concurrent Spark jobs sharing the
        # executors; layers derived from written ones follow, beside the indexes. Every
        # write must finish before the first error is re-raised, so no job outlives the call.
        plain = [(n, v) for n, v in layers.items() if not callable(v)]
        derived = [(n, v) for n, v in layers.items() if callable(v)]
        for group in (
            [(write, *layer) for layer in plain],
            [(index, n) for n, _ in plain] + [(write, *layer) for layer in derived],
            [(index, n) for n, _ in derived],
        ):
            if not group:
                continue
            with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(group)))) as pool:
                futures = [pool.submit(*step) for step in group]
                errors = [f.exception() for f in futures]
            first = next((e for e in errors if e is not None), None)
            if first is not None:
                raise first
        out = self._fs.create(self._marker(run), False)
        out.write(bytearray(run.encode()))
        out.close()
        self._published.add(run)
        return run


def replace_layers(spark: SparkSession, layers: dict, root: str | None = None, **options) -> dict[str, DataFrame]:
    """Publish ``layers`` in one switch and return them as published."""
    store = LayerStore(spark, root)
    run = store.publish(layers, **options)
    return {name: store.read(name, run) for name in layers}
