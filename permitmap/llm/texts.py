"""Helpers that the text operators share: loading, storing, hashing words."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.sources.checkpoints import checkpoint_dir


def load(spark: SparkSession, location: str, table: str) -> DataFrame:
    """One Parquet table (a file or a folder of files) below ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the checkpoint folder that the driver and executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    A lost executor then costs a re-read instead of a recomputation, and joins
    read the copy through exchanges of their own, which adaptive execution can
    split where a key is hot. The files follow the life of the checkpoint folder.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_ranges(df: DataFrame, key: str, partitions: int, out: str) -> tuple[DataFrame, int]:
    """``df`` with the number (``out``) of the ascending range of ``key`` each row is in,
    and how many ranges there are. Null keys are in the first one."""
    cuts = sorted(set(df.approxQuantile(key, [i / partitions for i in range(1, partitions)], 0.1 / partitions))) or [0.0]
    numbered = df.withColumn("__number", F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    ranged = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="__number", outputCol="__range").transform(numbered)
    return ranged.withColumn(out, F.col("__range").cast("int")).drop("__number", *({"__range"} - {out})), len(cuts) + 1


def slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of at most ``rows`` rows."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def shingle_hashes(text: str | None, size: int, lower: bool = True) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``size`` words, repeats included.

    Words are separated by ASCII white space and joined by one space; ``lower``
    lower-cases A-Z. A text with fewer words gives one hash of all of them, a text
    without words none.
    """
    data = (text or "").encode()
    words = (data.lower() if lower else data).split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    n = max(1, len(words) - size + 1)
    digest = xxhash.xxh64_intdigest
    last = ends[min(size, len(words)) - 1:]
    return np.fromiter((digest(joined[a:b - 1], 42) for a, b in zip([0, *ends[:n - 1]], last, strict=True)),
                       np.uint64, n)
