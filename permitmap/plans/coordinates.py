"""Coordinate jobs over whole tables: routing, projection, grading, comparison.

Each job is a single pass over its table plus, where a format label is needed,
one broadcast join with the code dictionary. Nothing here shuffles except the
inventory comparison (a join on the inventory well id) and the basin lookup
(an equi-join on horizontal strips of the polygons).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.functions import coords as C
from permitmap.functions import geometry as G
from permitmap.operators.spatial import locate, points_in_polygons, to_degrees
from permitmap.sources.tables import Sources, load_sources


def _labelled(src: Sources, table: str, code: str = "crdnt_cd", out: str = "format_label") -> DataFrame:
    return src.codebook().decode(src[table], labels={code: out})


# ------------------------------------------------------------------ stations

def route_stations(src: Sources) -> DataFrame:
    """Every station with its format label, route and UTM point (current ordinates)."""
    df = _labelled(src, "stn")
    return locate(df, "long_no", "lat_no", "format_label")


def coordinate_routing(spark: SparkSession, location: str) -> DataFrame:
    """Route each station's current coordinates to DD, DMS or UTM by format label
    and envelope, and build its UTM zone 16N point. One row per station."""
    return route_stations(load_sources(spark, location)).select(
        "stn_id", "format_label", "route", "shape_x", "shape_y")


def utm_to_degrees(spark: SparkSession, location: str) -> DataFrame:
    """Convert every located station point back to NAD83 degrees (8 decimals)."""
    df = route_stations(load_sources(spark, location)).where(F.col("route").isNotNull())
    return to_degrees(df, "shape_x", "shape_y").select("stn_id", "route", "longitude", "latitude")


def station_coordinate_quality(spark: SparkSession, location: str) -> DataFrame:
    """Grade every station's current coordinates by axis, pair, format and point."""
    df = route_stations(load_sources(spark, location))
    df = df.withColumns(C.grade_columns("format_label", "long_no", "lat_no"))
    return df.select(
        "stn_id", "format_label", "status_longitude", "status_latitude", "status_ll",
        C.format_status("format_label").alias("status_coord_code"),
        C.shape_status("shape_x").alias("status_shape"),
    )


def lost_coordinate_audit(spark: SparkSession, location: str) -> DataFrame:
    """Stations whose current ordinate is missing while the original survives.

    Only stations whose format code is in the dictionary are listed, with the
    format label; ordinates are shown as stored.
    """
    src = load_sources(spark, location, cleaned=False)
    codes = src.codebook().codes.select(F.col("tp_id"), F.col("tp_dsc"))
    stn = src["stn"]
    lost_x = F.col("long_no").isNull() & F.col("org_long_no").isNotNull() & (F.col("org_long_no") != 0)
    lost_y = F.col("lat_no").isNull() & F.col("org_lat_no").isNotNull() & (F.col("org_lat_no") != 0)
    return (
        stn.where(lost_x | lost_y)
        .join(F.broadcast(codes) if src.codebook().small else codes, F.col("crdnt_cd") == F.col("tp_id"))
        .select("stn_id", "long_no", "org_long_no", "lat_no", "org_lat_no", "tp_dsc")
    )


def station_original_vs_current(spark: SparkSession, location: str) -> DataFrame:
    """How far and in which direction each station moved from its original position."""
    df = _labelled(load_sources(spark, location), "stn")
    df = locate(df, "long_no", "lat_no", "format_label", route_out=None, x_out="cx", y_out="cy")
    df = locate(df, "org_long_no", "org_lat_no", "format_label", route_out=None, x_out="ox", y_out="oy")
    return df.select(
        "stn_id",
        G.movement_status("ox", "oy", "cx", "cy", new_name="Current", old_name="Original").alias("status_move"),
        G.distance("ox", "oy", "cx", "cy").alias("distance"),
        G.bearing("ox", "oy", "cx", "cy").alias("bearing"),
    )


def grid_cell_keys(spark: SparkSession, location: str, cell: float = 1000.0,
                   store_root: str | None = None) -> DataFrame:
    """Key every located station by its 1,000 m grid cell and publish the located
    stations clustered by cell (each file then covers a compact block of cells,
    so a spatial lookup opens few files); returns the keys read back."""
    from permitmap.sources import layout
    from permitmap.sources.snapshot import LayerStore

    df = route_stations(load_sources(spark, location)).where(F.col("route").isNotNull())
    points = layout.with_grid_cells(df.select("stn_id", "route", "shape_x", "shape_y"), cell=cell)
    store = LayerStore(spark, store_root)
    run = store.publish({"station_grid": layout.cluster_by_grid(points)})
    return store.read("station_grid", run).select("stn_id", "cell_x", "cell_y")


def points_in_basins(spark: SparkSession, location: str) -> DataFrame:
    """Every (located station, basin) pair where the basin polygon contains the station."""
    src = load_sources(spark, location)
    pts = route_stations(src).where(F.col("route").isNotNull()).select("stn_id", "shape_x", "shape_y")
    return points_in_polygons(pts, src["basins"], ["basin_id"]).select(
        "stn_id", "basin_id", "shape_x", "shape_y")


# -------------------------------------------------------------------- sites

def site_coordinate_quality(spark: SparkSession, location: str) -> DataFrame:
    """Grade every ERP site's coordinates and infer a format where it is missing."""
    df = _labelled(load_sources(spark, location), "proj_site")
    df = df.withColumns(C.grade_columns("format_label", "long_no", "lat_no"))
    candidate = F.col("format_label").isNull() & F.col("long_no").isNotNull() & F.col("lat_no").isNotNull()
    return df.select(
        "site_id", "format_label", "status_longitude", "status_latitude", "status_ll",
        C.format_status("format_label").alias("status_coord_code"),
        F.when(candidate, C.infer_format("long_no", "lat_no")).alias("inferred_format"),
    )


def utm_projection(spark: SparkSession, location: str) -> DataFrame:
    """Project every ERP site position given in degrees (DD or DMS) to UTM 16N."""
    df = _labelled(load_sources(spark, location), "proj_site")
    df = locate(df, "long_no", "lat_no", "format_label", x_out="x", y_out="y",
                lon_out="lon_deg", lat_out="lat_deg")
    return df.where(F.col("route").isin(C.DD, C.DMS)).select(
        "site_id", "route", "lon_deg", "lat_deg", "x", "y")


# ---------------------------------------------------------------- inventory

def dms_normalization(spark: SparkSession, location: str) -> DataFrame:
    """Packed DMS ordinates of the well inventory as signed decimal degrees."""
    inv = load_sources(spark, location)["well_inv"]
    return inv.select(
        "wi_id", "longitude", "latitude",
        (-C.dms_to_degrees("longitude")).alias("longitude_dd"),
        C.dms_to_degrees("latitude").alias("latitude_dd"),
    )


def inventory_coordinate_quality(spark: SparkSession, location: str) -> DataFrame:
    """Grade the inventory's packed DMS coordinates by axis and pair."""
    inv = load_sources(spark, location)["well_inv"]
    g = C.grade_columns(None, "longitude", "latitude", fixed_format=C.DMS)
    return inv.withColumns(g).select(
        "wi_id", "status_longitude", "status_latitude", "status_ll",
        C.strictly_inside(C.DMS, "longitude", "latitude").alias("located"),
    )


def inventory_vs_station_position(spark: SparkSession, location: str) -> DataFrame:
    """Compare each station's position with the inventory's position of the same well.

    Repeated inventory rows are copies, so the inventory side is de-duplicated
    (map-side first) before the join on ``wi_id``.
    """
    src = load_sources(spark, location)
    stn = locate(_labelled(src, "stn").where(F.col("wi_id").isNotNull()),
                 "long_no", "lat_no", "format_label", route_out=None, x_out="sx", y_out="sy")
    inv = src["well_inv"].select("wi_id", "longitude", "latitude").distinct()
    inv = locate(inv, "longitude", "latitude", None, fixed_format=C.DMS, route_out=None,
                 x_out="ix", y_out="iy")
    joined = stn.select("stn_id", "wi_id", "sx", "sy").join(inv.select("wi_id", "ix", "iy"), "wi_id")
    return joined.select(
        "stn_id", "wi_id",
        G.movement_status("ix", "iy", "sx", "sy", new_name="Station", old_name="Inventory").alias("status_move"),
        G.distance("ix", "iy", "sx", "sy").alias("distance"),
    )
