"""What all sources hold about a well, gathered under its state well id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.operators.spread import farthest_distances
from permitmap.plans.coordinates import route_stations
from permitmap.plans.inventory import inventory_rows
from permitmap.sources.layout import cluster_by_key
from permitmap.sources.snapshot import replace_layers
from permitmap.sources.tables import Sources, load_sources

LAYER = "state_well_records"


def with_well_id(df: DataFrame, column: str) -> DataFrame:
    """Add ``well_id``, the state well id without surrounding spaces and in capitals; rows
    without one are dropped."""
    return df.withColumn("well_id", F.upper(F.trim(column))).where("well_id <> ''")


def build_well_records(src: Sources) -> DataFrame:
    """One row per state well id that a station or an inventory entry carries.

    Every source is first reduced to rows of ``well_id`` and the figures it knows; these
    are added up in one aggregation, so no well's records ever meet in full.
    """
    stations = with_well_id(src["stn"].select("stn_id", "fl_unq_well_id"), "fl_unq_well_id").select("stn_id", "well_id")
    entries = with_well_id(src["well_inv"].select("wi_id", "state_id"), "state_id").select("wi_id", "well_id").distinct()
    completions = src["cmplnc_item"].where("cmplt_dt IS NOT NULL").groupBy(F.col("sbmt_stn_id").alias("stn_id")).agg(F.max("cmplt_dt").alias("last_completion"))
    permits = (src["proj_stn"].select("cur_id", "stn_id").join(stations, "stn_id").select("well_id", "cur_id").distinct()
               .join(src["reg_proj"].select("cur_id"), "cur_id", "left_semi"))
    points = with_well_id(route_stations(src), "fl_unq_well_id").select("well_id", "shape_x", "shape_y").unionByName(
        with_well_id(inventory_rows(src), "state_id").select("well_id", "shape_x", "shape_y"))
    known = [
        stations.join(completions, "stn_id", "left").select("well_id", "last_completion", F.lit(1).alias("stations")),
        entries.select("well_id", F.lit(1).alias("inventory_entries")),
        permits.select("well_id", F.lit(1).alias("permits")),
        farthest_distances(points, "well_id"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), known)
    return rows.groupBy("well_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("stations", "inventory_entries", "permits")],
        F.max("last_completion").alias("last_completion"), F.max("spread").alias("spread"))


def state_well_records(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Gather what all sources hold under each state well id, publish it and return it.

    Stations, inventory entries and permits are counted once each; ``last_completion`` is
    the latest completion reported for one of the stations; ``spread`` is how many metres
    apart the recorded positions lie (NULL without any), large where a source has a well in
    the wrong place. Each file covers a range of ids: ``LayerStore.lookup`` opens one for a well.
    """
    records = build_well_records(load_sources(spark, location))
    return replace_layers(spark, {LAYER: records}, store_root, layouts={LAYER: lambda df: cluster_by_key(df, ["well_id"])})[LAYER]
