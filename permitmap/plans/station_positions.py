"""Jobs about where stations are and what lies around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.functions import coords as C
from permitmap.operators.nearby import sums_within
from permitmap.operators.relational import first_station_per_project
from permitmap.operators.spatial import locate
from permitmap.plans.coordinates import route_stations
from permitmap.plans.stations import station_allocation_groups
from permitmap.plans.well_permits import active_well_projects
from permitmap.sources.tables import Sources, load_sources


def routed(label: str, x: str, y: str) -> F.Column:
    """The format in which a raw position gives a point, or NULL."""
    return F.expr(C.route_sql(label, x, y, C.ENVELOPES))


def position(source: str, label: str, x: str, y: str) -> F.Column:
    """A raw position with its source and format, or NULL if it gives no point."""
    found = routed(label, x, y)
    return F.when(found.isNotNull(), F.struct(F.lit(source).alias("source"), F.expr(x).alias("x"), F.expr(y).alias("y"), found.alias("format")))


def application_positions(src: Sources) -> DataFrame:
    """``stn_id, application``: the position that the first permit application for each
    station gave, among those that give a point."""
    firsts = first_station_per_project(src["proj_stn"].select("cur_id", "stn_id"))
    projects = src.codebook().decode(src["reg_proj"].select("cur_id", "wp_long_no", "wp_lat_no", "wp_crdnt_cd"), labels={"wp_crdnt_cd": "label"})
    placed = projects.select("cur_id", position("application", "label", "wp_long_no", "wp_lat_no").alias("application")).where("application IS NOT NULL")
    return placed.join(firsts, "cur_id").groupBy("stn_id").agg(F.min_by("application", "cur_id").alias("application"))


def station_position_recovery(spark: SparkSession, location: str) -> DataFrame:
    """Find a position for every station that has none on the map.

    Tried in turn: the station's own ordinates in the first format they fit, if it names
    none (``salvage``); its ``original`` ordinates; the position on the ``application`` of
    the first permit that starts at it; its entry in the well ``inventory``. Stations
    without a ``source`` need a visit.
    """
    src = load_sources(spark, location)
    lost = route_stations(src).where("route IS NULL").select("stn_id", "long_no", "lat_no", "org_long_no", "org_lat_no", "format_label", "wi_id")
    fits = C.infer_format_sql("long_no", "lat_no")
    inventory = (src["well_inv"].select("wi_id", position("inventory", "'DMS'", "longitude", "latitude").alias("inventory"))
                 .groupBy("wi_id").agg(F.max("inventory").alias("inventory")))
    tried = lost.join(application_positions(src), "stn_id", "left").join(inventory, "wi_id", "left").select("stn_id", F.coalesce(
        F.when(F.col("format_label").isNull(), position("salvage", f"({fits})", "long_no", "lat_no")),
        position("original", "format_label", "org_long_no", "org_lat_no"), "application", "inventory").alias("found"))
    return locate(tried.select("stn_id", "found.*"), "x", "y", "format", route_out=None).select("stn_id", "source", "shape_x", "shape_y")


def nearby_allocations(spark: SparkSession, location: str, metres: float = 1000.0) -> DataFrame:
    """For every active well permit with a located station, the other stations within
    ``metres`` that hold an allocation, and how much water they may withdraw a day."""
    src = load_sources(spark, location)
    placed = route_stations(src).where("route IS NOT NULL").selectExpr("stn_id", "shape_x AS x", "shape_y AS y")
    permits = active_well_projects(src).select("cur_id").join(first_station_per_project(src["proj_stn"].select("cur_id", "stn_id")), "cur_id")
    allocated = (station_allocation_groups(src).where("station_allocation_gpd IS NOT NULL")
                 .groupBy("stn_id").agg(F.sum("station_allocation_gpd").alias("gpd")).join(placed, "stn_id"))
    starts = permits.select("stn_id").distinct().join(placed, "stn_id")
    sums = sums_within(starts, allocated, "stn_id", "gpd", metres)
    own = allocated.select("stn_id", F.col("gpd").alias("own"))
    found = starts.select("stn_id").join(sums, "stn_id", "left").join(own, "stn_id", "left").select(
        "stn_id",
        (F.coalesce("partners", F.lit(0)) - F.col("own").isNotNull().cast("bigint")).alias("neighbours"),
        (F.coalesce("gpd", F.lit(0)) - F.coalesce("own", F.lit(0))).alias("allocation_gpd"))
    return permits.join(found, "stn_id").select("cur_id", "stn_id", "neighbours", "allocation_gpd")
