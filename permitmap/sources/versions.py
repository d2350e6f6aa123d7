"""Tables that several jobs edit, kept as a row of versions.

Each commit writes new Parquet files and then one small manifest,
``versions/<number>.json``, which names the files of every table. A commit states the
version it was worked out from and takes the next number; if another job has taken it in
the meantime, the commit fails and nothing changes. So no edit is lost, ids handed out
from one version are never handed out twice, and tables committed together are always seen
together. Files that a commit leaves unchanged are named again, not written again.

The manifest is put in place by a rename that never overwrites, which HDFS and similar
file systems do atomically.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class CommitConflict(RuntimeError):
    """Another job has committed since the tables were read."""


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path("versions").getFileSystem(self._conf)

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}")

    def latest(self) -> int:
        """The number of the newest version, 0 before the first commit."""
        if not self._fs.exists(self._path("versions")):
            return 0
        names = [f.getPath().getName() for f in self._fs.listStatus(self._path("versions"))]
        return max((int(n[:-5]) for n in names if n.endswith(".json") and not n.startswith((".", "_"))), default=0)

    def files(self, version: int) -> dict[str, list[str]]:
        """The files of each table in a version, below the root."""
        if not version:
            return {}
        stream = self._fs.open(self._path(f"versions/{version}.json"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, table: str, version: int | None = None, only: list[str] | None = None) -> DataFrame:
        """A table as of a version (default: the newest), or just some of its files."""
        found = self.files(self.latest() if version is None else version)
        if table not in found:
            raise FileNotFoundError(f"no version of {table} in {self.root}")
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in (found[table] if only is None else only)])

    def commit(self, base: int, tables: dict[str, DataFrame], keep: dict[str, list[str]] | None = None) -> int:
        """Make ``tables`` part of the version after ``base``; returns its number.

        Each table consists of the rows given and of those of its files that ``keep`` names
        (default: none). Tables that are not given stay as they are. Raises
        :class:`CommitConflict` if ``base`` is no longer the newest version.
        """
        manifest, folder = self.files(base), f"data/{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/{folder}/{name}")
            written = [f.getPath().getName() for f in self._fs.listStatus(self._path(f"{folder}/{name}"))]
            manifest[name] = (keep or {}).get(name, []) + [f"{folder}/{name}/{f}" for f in sorted(written) if f.endswith(".parquet")]
        draft, target = self._path(f"{folder}/manifest.json"), self._path(f"versions/{base + 1}.json")
        self._fs.mkdirs(self._path("versions"))
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        if self.latest() != base or not self._moved(draft, target):
            raise CommitConflict(f"version {base} of {self.root} is no longer the newest; read it again and repeat the change")
        return base + 1

    def _moved(self, draft, target) -> bool:
        """Rename unless the target exists."""
        never_overwrite = self.spark._sc._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        files = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        try:
            files.rename(self._fs.makeQualified(draft), self._fs.makeQualified(target), never_overwrite)
        except Exception:
            if self._fs.exists(target):
                return False
            raise
        return True
