"""Incremental jobs on Structured Streaming.

Each job reads a source table as a file stream (new Parquet files arriving in
its folder), processes each micro-batch with the same column logic as the batch
jobs, and writes through ``foreachBatch`` into a result folder partitioned by
batch id. A batch rewrites only its own ``batch_id=<n>`` partition, so replaying
a batch after a failure overwrites what the failed attempt may have left, and
the checkpoint (offsets, commits and, for the allocation averages, the state
store) lets a restarted query resume where it stopped: no row is lost or
counted twice. ``availableNow`` processes everything present and stops, which
suits scheduled runs; a long-running deployment uses a processing-time trigger
instead.

Readers resolve the latest result per key across batches, so arrival order and
batch boundaries do not change the final result.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitmap.functions import coords as C
from permitmap.operators.relational import ALLOCATION_KEYS, CodeBook
from permitmap.operators.spatial import locate
from permitmap.sources.snapshot import default_store_root
from permitmap.sources.tables import SCHEMAS, blank_to_null, read_table


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its checkpoint and its results."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def output(self, name: str = "result") -> str:
        return f"{self.root}/{name}"


def stream_paths(spark: SparkSession, job: str, location: str, root: str | None = None) -> StreamPaths:
    """Stable paths for one job over one source folder, so a rerun resumes."""
    key = hashlib.sha1(location.encode()).hexdigest()[:12]
    base = (root or default_store_root(spark)).rstrip("/")
    return StreamPaths(f"{base}/streams/{job}/{key}")


def read_stream(spark: SparkSession, location: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over a table's files with the declared schema.

    They are the Parquet files in the folder ``<location>/<table>.parquet``, or else
    the files ``<location>/<table>*.parquet``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/{table}.parquet")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(folder) and files.getFileStatus(folder).isDirectory():
        return reader.parquet(folder.toString())
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(location)


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _run(stream: DataFrame, handler, paths: StreamPaths, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The row of the highest ``order`` per key (NULL keys group together)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank", order)


# ----------------------------------------------------------- station validation

def validate_stations(batch: DataFrame, book: CodeBook) -> DataFrame:
    """Route, point and pair status of each station record."""
    df = book.decode(blank_to_null(batch), labels={"crdnt_cd": "format_label"})
    df = locate(df, "long_no", "lat_no", "format_label")
    df = df.withColumns(C.grade_columns("format_label", "long_no", "lat_no"))
    return df.select("stn_id", "route", "shape_x", "shape_y", F.col("status_ll"))


def run_station_validation(spark: SparkSession, location: str, paths: StreamPaths,
                           files_per_batch: int | None = None) -> None:
    book = CodeBook(blank_to_null(read_table(spark, location, "ref_codes")))
    out = paths.output()

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_partition(validate_stations(batch, book), out, batch_id)

    _run(read_stream(spark, location, "stn", files_per_batch), handle, paths)


def station_validation_results(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current result per station: the one from the latest batch that saw it."""
    return latest_per_key(spark.read.parquet(paths.output()), ["stn_id"])


def station_validation_stream(spark: SparkSession, location: str) -> DataFrame:
    """Validate and locate station records as they arrive; one current result per station."""
    paths = stream_paths(spark, "station_validation", location)
    run_station_validation(spark, location, paths)
    return station_validation_results(spark, paths)


# ----------------------------------------------------------- site quarantine

def route_sites(batch: DataFrame, book: CodeBook) -> DataFrame:
    df = book.decode(blank_to_null(batch), labels={"crdnt_cd": "format_label"})
    df = locate(df, "long_no", "lat_no", "format_label", default_label=C.DMS)
    return df.select("site_id", "long_no", "lat_no", "format_label", "route", "shape_x", "shape_y")


def run_site_quarantine(spark: SparkSession, location: str, paths: StreamPaths,
                        files_per_batch: int | None = None) -> None:
    book = CodeBook(blank_to_null(read_table(spark, location, "ref_codes")))
    points, quarantine = paths.output("points"), paths.output("quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = route_sites(batch, book).persist()
        _write_partition(routed.where("route IS NOT NULL"), points, batch_id)
        _write_partition(routed.where("route IS NULL"), quarantine, batch_id)
        routed.unpersist()

    _run(read_stream(spark, location, "proj_site", files_per_batch), handle, paths)


def site_quarantine_results(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    located = spark.read.parquet(paths.output("points")).withColumn("located", F.lit(True))
    held = spark.read.parquet(paths.output("quarantine")).withColumn("located", F.lit(False))
    both = located.unionByName(held)
    return latest_per_key(both, ["site_id"]).select("site_id", "located", "shape_x", "shape_y")


def unlocated_quarantine_stream(spark: SparkSession, location: str) -> DataFrame:
    """Route arriving ERP sites: located ones to the point feed, the rest to quarantine."""
    paths = stream_paths(spark, "site_quarantine", location)
    run_site_quarantine(spark, location, paths)
    return site_quarantine_results(spark, paths)


# ----------------------------------------------------------- allocation averages

def run_allocation_averages(spark: SparkSession, location: str, paths: StreamPaths,
                            files_per_batch: int | None = None) -> None:
    """Running sum and count of allocations per group, kept in the state store;
    each batch writes the groups it changed."""
    stream = read_stream(spark, location, "proj_alloc", files_per_batch)
    sums = stream.groupBy(*ALLOCATION_KEYS).agg(
        F.sum("alloc_qty").alias("qty_sum"), F.count("alloc_qty").alias("qty_count"))
    out = paths.output()

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch, out, batch_id)

    _run(sums, handle, paths, output_mode="update")


def allocation_average_results(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    latest = latest_per_key(spark.read.parquet(paths.output()), ALLOCATION_KEYS)
    return latest.select(
        *ALLOCATION_KEYS,
        F.expr("CAST(round(CASE WHEN qty_count > 0 THEN qty_sum / qty_count END, 0) AS BIGINT)")
        .alias("station_allocation_gpd"),
    )


def allocation_average_stream(spark: SparkSession, location: str) -> DataFrame:
    """Maintain average station allocations incrementally as allocation rows arrive."""
    paths = stream_paths(spark, "allocation_average", location)
    run_allocation_averages(spark, location, paths)
    return allocation_average_results(spark, paths)
