"""Corrections to the source stations: missing format codes and missing inventory links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.functions import coords as C
from permitmap.operators.nearest import nearest
from permitmap.operators.relational import first_station_per_project
from permitmap.operators.spatial import locate
from permitmap.plans.coordinates import route_stations
from permitmap.plans.inventory import inventory_rows
from permitmap.plans.well_permits import active_well_projects
from permitmap.sources.snapshot import replace_layers
from permitmap.sources.tables import load_sources


def nearest_inventory_well(spark: SparkSession, location: str) -> DataFrame:
    """Propose the nearest inventory well for every located station that names none,
    with its distance in metres, for staff to confirm."""
    src = load_sources(spark, location)
    stations = route_stations(src).where("wi_id IS NULL").selectExpr("stn_id", "shape_x AS x", "shape_y AS y")
    inventory = inventory_rows(src).selectExpr("wi_id", "shape_x AS x", "shape_y AS y").where("wi_id IS NOT NULL")
    return nearest(stations, inventory, "stn_id", "wi_id")


def station_format_salvage(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Give stations without a known coordinate format the code of the first format whose
    envelope holds their ordinates, and publish the corrected station table.

    Returns the corrected stations with their new point and the number of well permits
    that take their position from them.
    """
    src = load_sources(spark, location)
    stored = load_sources(spark, location, cleaned=False)["stn"]
    # At most one row per format.
    codes = src["ref_codes"].where(F.col("tp_dsc").isin(*C.FORMATS)).groupBy(F.col("tp_dsc").alias("new_format")).agg(
        F.min("tp_id").alias("new_crdnt_cd"))
    labelled = src.codebook().decode(stored, labels={"crdnt_cd": "format_label"})
    fitting = labelled.withColumn("new_format", F.when(F.col("format_label").isNull(), C.infer_format("long_no", "lat_no")))
    coded = fitting.join(F.broadcast(codes), "new_format", "left")

    table = coded.withColumn("crdnt_cd", F.coalesce("new_crdnt_cd", "crdnt_cd")).select(stored.columns)
    replace_layers(spark, {"stn": table}, store_root)

    permits = (
        active_well_projects(src).select("cur_id").distinct()
        .join(first_station_per_project(src["proj_stn"].select("cur_id", "stn_id")), "cur_id")
        .groupBy("stn_id").agg(F.count(F.lit(1)).alias("permits"))
    )
    fixed = locate(coded.where("new_crdnt_cd IS NOT NULL"), "long_no", "lat_no", "new_format", route_out=None)
    return fixed.join(permits, "stn_id", "left").select(
        "stn_id", F.col("crdnt_cd").alias("old_crdnt_cd"), "new_crdnt_cd", "new_format", "shape_x", "shape_y",
        F.coalesce("permits", F.lit(0)).cast("bigint").alias("permits"))
