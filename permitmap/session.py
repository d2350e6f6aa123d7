"""Session settings for running the jobs.

``cluster_settings`` returns the configuration the jobs are designed for on a
large cluster: adaptive execution with partition coalescing and skew-join
splitting, a shuffle partition count sized from the input volume, UTC session
time, and no UI server. ``local_session`` builds a small local session with the
same choices, for development and tests.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes per shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Initial shuffle partitions: enough for about 256 MiB per partition (the
    joins fan rows out, so shuffles can exceed the input), at least three waves
    of the cluster's cores; adaptive execution coalesces small ones at run time."""
    by_size = math.ceil(2 * input_bytes / ADVISORY_PARTITION_BYTES)
    return max(3 * cores, by_size)


def cluster_settings(input_bytes: int, cores: int) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes, cores)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.ui.enabled": "false",
    }


def local_session(cores: int = 8, app: str = "permitmap", extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    settings = cluster_settings(0, cores)
    settings["spark.sql.shuffle.partitions"] = str(2 * cores)
    settings.update(extra or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
