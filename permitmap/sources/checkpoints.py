"""Reliable checkpoints in the cluster's shared checkpoint directory.

Jobs that reuse an intermediate result whose row ids must stay fixed (ids come
from ``monotonically_increasing_id``, which depends on row order within a
partition) or whose lineage grows with iterations materialise it here, so a lost
executor re-reads the checkpoint instead of recomputing with different ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    """The warehouse directory, which all machines of a cluster must share, as for Spark's own tables.

    Its path does not tell whether they do: ``file:/mnt/tables`` may be a network folder
    that every machine has mounted.
    """
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    Uses the directory already set on the context, else ``spark.checkpoint.dir``;
    if neither is set, a ``_checkpoints`` folder under the warehouse directory
    (the cluster's shared table location) is set and used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = warehouse_dir(spark) + "/_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory now and continue from the copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def staged(tables: dict[str, DataFrame], parallel: int = 4) -> Iterator[dict[str, DataFrame]]:
    """Copies of ``tables`` in the checkpoint directory, removed when the block ends.

    Each table is read once; what is done in the block reads the copies, which are columnar,
    so filters and column selections still reach their scans.
    """
    spark = next(iter(tables.values())).sparkSession
    root = f"{checkpoint_dir(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"

    def copied(name: str) -> DataFrame:
        tables[name].write.parquet(f"{root}/{name}")
        return spark.read.schema(tables[name].schema).parquet(f"{root}/{name}")

    try:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            copies = list(pool.map(copied, tables))
        yield dict(zip(tables, copies, strict=True))
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
