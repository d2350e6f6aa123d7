"""Reading a table of the operational permitting database over JDBC.

The read is split into ``partitions`` parallel range queries on a numeric key
(``split_col`` between ``lower`` and ``upper``), so every executor pulls its own
slice; filters and column selections on the result are pushed into those
queries. The account should be read-only; credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_remote(spark: SparkSession, url: str, table: str, split_col: str, lower: int, upper: int,
                partitions: int, user: str, password: str, driver: str | None = None,
                fetch_size: int = 10000) -> DataFrame:
    """``schema.table`` from the database at ``url``, read in ``partitions`` ranges."""
    props = {"user": user, "password": password, "fetchsize": str(fetch_size)}
    if driver:
        props["driver"] = driver
    return spark.read.jdbc(url, table, column=split_col, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)
