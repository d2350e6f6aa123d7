"""Well permit layer, the well permit diagnostics and the reports built on them.

Well permit rows: active well construction permits (rule 498, not rescinded,
not denied or withdrawn), each at its first (smallest) linked station, which
must exist, times each completion report submitted for that station (or none).
No de-duplication.

Diagnostics: the same rows with the application's own (old) position compared to
the station's (new) position: raw values, format, point and degrees for both,
per-axis, pair and format statuses, movement status, distance and bearing, and
a salvage point for rows whose format is missing but whose values fall inside
one format's envelope.

Plan shape: everything per project - filters, the first-station aggregate (map
side partial minimum, so a project with a huge number of links is reduced before
the shuffle), the station join, both positions, statuses and movement - is
computed before the completion-report join, which is the only step that can
multiply rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.functions import coords as C
from permitmap.functions import geometry as G
from permitmap.functions.codes import flag_sql, location_method_sql
from permitmap.functions.geodesics import with_geodesic
from permitmap.functions.projection import projected_points
from permitmap.operators.ids import assign_row_ids
from permitmap.operators.relational import first_station_per_project as first_station
from permitmap.operators.relational import skew_safe_join
from permitmap.operators.spatial import locate, to_degrees
from permitmap.sources.checkpoints import materialize
from permitmap.sources.layers import WELL_PERMIT, conform
from permitmap.sources.snapshot import replace_layers
from permitmap.sources.tables import Sources, load_sources

WELL_RULE_ID = 498
EXCLUDED_STAGES = ("RESC",)
EXCLUDED_RECOMMENDATIONS = ("Administrative Denial", "Substantive Denial", "Withdrawn")


def first_station_per_project(spark: SparkSession, location: str) -> DataFrame:
    """One station per project: the smallest linked station id."""
    return first_station(load_sources(spark, location)["proj_stn"].select("cur_id", "stn_id"))


def active_well_projects(src: Sources) -> DataFrame:
    """Well construction projects that are neither rescinded nor denied/withdrawn.
    A NULL stage or recommendation label fails the test."""
    book = src.codebook()
    proj = src["reg_proj"].where(F.col("fac_rule_id") == F.lit(WELL_RULE_ID))
    proj = book.decode(proj, labels={"proj_stg_cd": "__stage", "proj_rcmmd_cd": "__rcmmd"})
    proj = proj.where(~F.col("__stage").isin(*EXCLUDED_STAGES) & ~F.col("__rcmmd").isin(*EXCLUDED_RECOMMENDATIONS))
    return proj.drop("__stage", "__rcmmd")


def _named_permits(src: Sources, proj: DataFrame, key: str, out: str) -> DataFrame:
    """``(cur_id, out)``: the number of the permit that ``key`` names, for the projects
    that name one. Most do not, and only two columns are shuffled for the others."""
    numbers = src["reg_proj"].select(F.col("cur_id").alias(key), F.col("full_app_no").alias(out))
    return proj.where(F.col(key).isNotNull()).select("cur_id", key).join(numbers, key).select("cur_id", out)


def permit_projects(src: Sources, only: DataFrame | None = None) -> DataFrame:
    """Per-project well permit attributes with the raw new and old positions and
    the located new (station) position; :func:`with_old_position` adds the old one.
    ``only`` (one column, ``cur_id``) restricts the work to some projects."""
    book = src.codebook()
    proj = active_well_projects(src)
    if only is not None:
        proj = proj.join(only, "cur_id", "left_semi")
    firsts = first_station(src["proj_stn"].select("cur_id", "stn_id"))
    stations = src["stn"].select(
        "stn_id", "long_no", "lat_no", "crdnt_cd", "mthd_dtrmn_cd", "cnty_id",
        "twnshp_id", "rng_id", "sect_id", "fl_unq_well_id",
    )
    rows = (
        proj.join(firsts, "cur_id")
        .join(_named_permits(src, proj, "rltd_cur_id", "related_permit_1"), "cur_id", "left")
        .join(_named_permits(src, proj, "cup_cur_id", "cu_permit"), "cur_id", "left")
        .join(stations, "stn_id")
    )
    rows = book.decode(
        rows,
        labels={
            "app_tp_cd": "job_type", "well_use_cd": "well_use", "cnty_id": "well_county",
            "mthd_dtrmn_cd": "__method", "dep_lic_no": "contractor_name",
            "grout_ln_tp_cd": "grout_line", "well_constr_mthd_cd": "construction_method",
            "crdnt_cd": "diag_coord_code", "wp_crdnt_cd": "diag_coord_code_old",
        },
        aliases={"proj_stg_cd": "status"},
    )
    rows = rows.selectExpr(
        "cur_id", "stn_id",
        "full_app_no AS permit_number",
        "lgcy_app_no AS legacy_permit_number",
        "related_permit_1",
        "rltd_txt AS related_permit_2",
        "job_type", "status",
        "offcl_id AS official_id",
        "dcsn_dt AS issue_date",
        "expir_dt AS expiration_date",
        f"{flag_sql('exmpt_cd', null_as='No')} AS exemption",
        "ownr_frst_nm AS owner_first",
        "ownr_last_nm AS owner_last",
        "well_use",
        "prmry_csng_dmtr_qty AS diameter",
        "est_well_dpth_qty AS appl_well_depth",
        "est_csng_dpth_qty AS appl_casing_depth",
        "top_opn_intrvl_dpth_val AS open_hole_from",
        "btm_opn_intrvl_dpth_val AS open_hole_to",
        "top_scrn_intrvl_dpth_val AS screen_from",
        "btm_scrn_intrvl_dpth_val AS screen_to",
        "loc_frst_addr_txt AS well_street",
        "loc_scnd_addr_txt AS well_street_2",
        "loc_city_nm AS well_city",
        "well_county",
        "prcl_id AS parcel_id",
        "twnshp_id AS township",
        "rng_id AS range",
        "sect_id AS section",
        "cu_permit",
        "fl_unq_well_id AS fluwid",
        f"{location_method_sql('__method')} AS location_method",
        "dep_lic_no AS contractor_license",
        "contractor_name",
        f"{flag_sql('wrca_cd')} AS wrca",
        f"{flag_sql('arc_cd', null_as='No')} AS arc",
        "grout_line", "construction_method",
        f"{flag_sql('delin_cd')} AS w62_524",
        "long_no AS diag_raw_longitude",
        "lat_no AS diag_raw_latitude",
        "wp_long_no AS diag_raw_longitude_old",
        "wp_lat_no AS diag_raw_latitude_old",
        "diag_coord_code", "diag_coord_code_old",
    )
    rows = locate(rows, "diag_raw_longitude", "diag_raw_latitude", "diag_coord_code", route_out="route")
    rows = to_degrees(rows, "shape_x", "shape_y", "longitude", "latitude")
    return rows.withColumns({"diag_longitude": F.col("longitude"), "diag_latitude": F.col("latitude")})


def with_old_position(rows: DataFrame) -> DataFrame:
    """Locate the application's own (old) position and its degrees."""
    rows = locate(rows, "diag_raw_longitude_old", "diag_raw_latitude_old", "diag_coord_code_old",
                  route_out="route_old", x_out="diag_shape_old_x", y_out="diag_shape_old_y")
    return to_degrees(rows, "diag_shape_old_x", "diag_shape_old_y", "diag_longitude_old", "diag_latitude_old")


def with_position_statuses(rows: DataFrame) -> DataFrame:
    """Per-axis, pair, format and shape statuses for the new and old positions."""
    out = {}
    for sfx, lon, lat, code, x in (
        ("", "diag_raw_longitude", "diag_raw_latitude", "diag_coord_code", "shape_x"),
        ("_old", "diag_raw_longitude_old", "diag_raw_latitude_old", "diag_coord_code_old", "diag_shape_old_x"),
    ):
        out.update(C.grade_columns(code, lon, lat, prefix="diag_status_", suffix=sfx))
        out[f"diag_status_coord_code{sfx}"] = C.format_status(code)
        out[f"diag_status_shape{sfx}"] = C.shape_status(x)
    return rows.withColumns(out)


def with_movement(rows: DataFrame) -> DataFrame:
    """Movement status, planar distance and compass bearing from old to new."""
    return rows.withColumns({
        "diag_status_move": G.movement_status("diag_shape_old_x", "diag_shape_old_y", "shape_x", "shape_y"),
        "diag_move_distance": G.distance("diag_shape_old_x", "diag_shape_old_y", "shape_x", "shape_y"),
        "diag_move_bearing": G.bearing("diag_shape_old_x", "diag_shape_old_y", "shape_x", "shape_y"),
    })


def salvage_candidate() -> F.Column:
    """Whether a row lacks its new format but has both raw values."""
    return (F.col("diag_coord_code").isNull() & F.col("diag_raw_longitude").isNotNull()
            & F.col("diag_raw_latitude").isNotNull())


def with_inferred_format(rows: DataFrame, legacy: bool = False) -> DataFrame:
    """The format that the values of rows without one fit, and its status."""
    rows = rows.withColumn(
        "diag_coord_code_salvage",
        F.when(salvage_candidate(), C.infer_format("diag_raw_longitude", "diag_raw_latitude", legacy=legacy)),
    )
    return rows.withColumn(
        "diag_status_coord_code_salvage",
        F.when(F.col("diag_coord_code_salvage").isNotNull(),
               F.when(F.col("diag_coord_code_salvage").isin(*C.FORMATS), F.lit(C.VALID)).otherwise(F.lit(C.INVALID))),
    )


def with_salvage(rows: DataFrame, legacy: bool = False) -> DataFrame:
    """Infer missing formats and build the salvage point from them."""
    rows = with_inferred_format(rows, legacy)
    rows = locate(rows, "diag_raw_longitude", "diag_raw_latitude", "diag_coord_code_salvage", route_out=None,
                  x_out="diag_shape_salvage_x", y_out="diag_shape_salvage_y")
    rows = to_degrees(rows, "diag_shape_salvage_x", "diag_shape_salvage_y",
                      "diag_longitude_salvage", "diag_latitude_salvage")
    return rows.withColumn(
        "diag_status_shape_salvage",
        F.when(salvage_candidate(), C.shape_status("diag_shape_salvage_x")),
    )


def diagnostic_projects(projects: DataFrame) -> DataFrame:
    """Per-project diagnostics (no completion-report fan-out)."""
    return with_salvage(with_movement(with_position_statuses(with_old_position(projects))))


def completion_reports(src: Sources) -> DataFrame:
    """Completion-report submittals keyed by project and submitting station. Their id
    tells equal reports apart."""
    return src["cmplnc_item"].select(
        "cmplnc_item_id", "cur_id", F.col("sbmt_stn_id").alias("stn_id"),
        F.col("cmplt_dt").alias("completion_date"),
        F.col("totl_well_dpth_qty").alias("wcr_well_depth"),
        F.col("csd_dpth_qty").alias("wcr_casing_depth"),
    ).where(F.col("stn_id").isNotNull())


def permit_rows(projects: DataFrame, src: Sources) -> DataFrame:
    """Fan projects out to one row per completion report of the first station;
    a project with a very large number of reports is salted over several tasks.
    ``cur_id`` and ``cmplnc_item_id`` together identify a row."""
    reports = completion_reports(src)
    return skew_safe_join(projects, reports, ["cur_id", "stn_id"], "left", hot_side="right",
                          counts_from=reports.select("cur_id", "stn_id"))


def build_well_permit(src: Sources, legacy: bool = False, keep_cur_id: bool = False,
                      check_widths: bool = True, only: DataFrame | None = None) -> DataFrame:
    """The published well permit layer. ``legacy`` drops UTM-routed rows, which
    the original system loses to its northing test; ``only`` restricts the layer to
    the projects with these ``cur_id``s."""
    projects = permit_projects(src, only)
    if legacy:
        projects = projects.where(F.coalesce(F.col("route") != F.lit(C.UTM), F.lit(True)))
    rows = assign_row_ids(permit_rows(projects, src))
    return conform(rows, WELL_PERMIT, check_widths, extra=("cur_id",) if keep_cur_id else ())


def well_permit_refresh(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Rebuild and publish the well permit layer; returns it as published."""
    return replace_layers(spark, {"well_permit": build_well_permit(load_sources(spark, location))}, store_root)["well_permit"]


def well_permit_refresh_legacy(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the well permit layer as the original system does."""
    return build_well_permit(load_sources(spark, location), legacy=True)


DIAGNOSTIC_COLUMNS = (
    "diag_shape_old_x", "diag_shape_old_y", "diag_shape_salvage_x", "diag_shape_salvage_y",
    "diag_longitude", "diag_latitude", "diag_longitude_old", "diag_latitude_old",
    "diag_longitude_salvage", "diag_latitude_salvage",
    "diag_raw_longitude", "diag_raw_latitude", "diag_raw_longitude_old", "diag_raw_latitude_old",
    "diag_coord_code", "diag_coord_code_old", "diag_coord_code_salvage",
    "diag_status_shape", "diag_status_shape_old", "diag_status_shape_salvage",
    "diag_status_ll", "diag_status_ll_old",
    "diag_status_longitude", "diag_status_latitude", "diag_status_longitude_old", "diag_status_latitude_old",
    "diag_status_coord_code", "diag_status_coord_code_old", "diag_status_coord_code_salvage",
    "diag_status_move", "diag_move_distance", "diag_move_bearing",
)


def build_diagnostics(src: Sources) -> DataFrame:
    """The diagnostic table: the well permit rows (no coordinate filter) with
    ``row_id``, ``cur_id``, both points, salvage and all statuses.

    Row ids number the permits and their completion reports in order, so layers built
    from the table at different times agree on them while the sources are the same."""
    # Only what tells the rows apart is sorted; the wide projects join the numbered rows.
    projects = permit_projects(src)
    reports = assign_row_ids(permit_rows(projects.select("cur_id", "stn_id"), src), "row_id", order_by=["cur_id", "cmplnc_item_id"])
    rows = skew_safe_join(diagnostic_projects(projects), reports, ["cur_id", "stn_id"], hot_side="right", counts_from=reports.select("cur_id", "stn_id"))
    attrs = [f.name for f in WELL_PERMIT.attributes]
    return rows.select("row_id", "cur_id", "shape_x", "shape_y", *attrs, *DIAGNOSTIC_COLUMNS)


def well_permit_diagnostics(spark: SparkSession, location: str) -> DataFrame:
    """The well permit diagnostic table, one row per well permit layer row."""
    return build_diagnostics(load_sources(spark, location))


def well_position_status(spark: SparkSession, location: str) -> DataFrame:
    """Grade each well permit's new (station) and old (application) position."""
    rows = with_position_statuses(with_old_position(permit_projects(load_sources(spark, location))))
    return rows.select(
        "cur_id", "stn_id", "diag_raw_longitude", "diag_raw_latitude", "diag_coord_code",
        "diag_longitude", "diag_latitude", "shape_x", "shape_y", "diag_status_shape",
        "diag_status_longitude", "diag_status_latitude", "diag_status_ll", "diag_status_coord_code",
        "diag_raw_longitude_old", "diag_raw_latitude_old", "diag_coord_code_old",
        "diag_longitude_old", "diag_latitude_old", "diag_shape_old_x", "diag_shape_old_y",
        "diag_status_shape_old", "diag_status_longitude_old", "diag_status_latitude_old",
        "diag_status_ll_old", "diag_status_coord_code_old",
    )


def well_movement(spark: SparkSession, location: str) -> DataFrame:
    """How far and in which direction each well permit's position moved."""
    rows = with_movement(with_old_position(permit_projects(load_sources(spark, location))))
    return rows.select(
        "cur_id", "shape_x", "shape_y", "diag_shape_old_x", "diag_shape_old_y",
        "diag_status_move", "diag_move_distance", "diag_move_bearing",
    )


def build_movement_segments(diag: DataFrame) -> DataFrame:
    """End points of every moved position (distance above zero)."""
    return diag.where(F.col("diag_move_distance") > F.lit(0.0)).select(
        "row_id",
        F.col("diag_shape_old_x").alias("x_old"), F.col("diag_shape_old_y").alias("y_old"),
        F.col("shape_x").alias("x_new"), F.col("shape_y").alias("y_new"),
    )


def movement_segments(spark: SparkSession, location: str) -> DataFrame:
    """End points of every moved well permit position, for drawing lines."""
    return build_movement_segments(build_diagnostics(load_sources(spark, location)))


def diagnostic_status_counts(spark: SparkSession, location: str) -> DataFrame:
    """Row counts of the diagnostic table per movement, position and salvage status."""
    src = load_sources(spark, location)
    graded = with_inferred_format(with_movement(with_position_statuses(with_old_position(permit_projects(src)))))
    diag = permit_rows(graded, src)
    keys = ["diag_status_move", "diag_status_ll", "diag_status_ll_old", "diag_status_coord_code_salvage"]
    return diag.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def move_distance_quantiles(spark: SparkSession, location: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of positive move distances per project.

    ``percentile_approx`` merges per-partition sketches, so no task ever holds
    all distances; its rank error is ``1/accuracy`` of the count.
    """
    qs = [0.5, 0.9, 0.99]
    rows = with_movement(with_old_position(permit_projects(load_sources(spark, location))))
    moved = rows.where(F.col("diag_move_distance") > F.lit(0.0))
    agg = moved.agg(
        F.percentile_approx("diag_move_distance", qs, accuracy).alias("d"),
        F.count(F.lit(1)).alias("moved"),
    )
    return agg.select(
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"), "d", "moved",
    ).select("q", F.col("d")[F.col("i")].alias("distance"), "moved")


def geometry_layer(diag: DataFrame, which: str) -> DataFrame:
    """The diagnostic table exposed with one of its points as the layer's shape:
    ``new`` (the station), ``old`` (the application) or ``salvage``. All
    non-spatial columns are kept; the other points are dropped."""
    xy = {"new": ("shape_x", "shape_y"), "old": ("diag_shape_old_x", "diag_shape_old_y"),
          "salvage": ("diag_shape_salvage_x", "diag_shape_salvage_y")}[which]
    points = {"shape_x", "shape_y", "diag_shape_old_x", "diag_shape_old_y",
              "diag_shape_salvage_x", "diag_shape_salvage_y"}
    rest = [c for c in diag.columns if c not in points]
    return diag.select(F.col(xy[0]).alias("shape_x"), F.col(xy[1]).alias("shape_y"), *rest)


def export_attributes(diag: DataFrame) -> DataFrame:
    """The diagnostic table without any of its three points, for reporting."""
    return diag.drop("shape_x", "shape_y", "diag_shape_old_x", "diag_shape_old_y",
                     "diag_shape_salvage_x", "diag_shape_salvage_y")


def build_movement_lines(segments: DataFrame, spacing_m: float = 1000.0) -> DataFrame:
    """A line per movement segment following the geodesic from old to new.

    Interior vertices lie about ``spacing_m`` apart on the ellipsoid's geodesic between the
    end points' NAD83 positions and are projected back to UTM 16N; the end points are the
    exact segment ends. The UTM envelope bounds a segment's length, and so the vertices
    that a row builds in place.
    """
    seg = to_degrees(segments, "x_old", "y_old", "__lon0", "__lat0", decimals=None)
    seg = to_degrees(seg, "x_new", "y_new", "__lon1", "__lat1", decimals=None)
    seg = seg.withColumn("__n", F.expr(f"CAST(greatest(1, ceil(hypot(x_new - x_old, y_new - y_old) / {spacing_m!r}D)) AS INT)"))
    seg = with_geodesic(seg, "__lon0", "__lat0", "__lon1", "__lat1", "__n", "__between")
    line = f"concat(array(struct(x_old AS x, y_old AS y)), {projected_points('__between')}, array(struct(x_new AS x, y_new AS y)))"
    return seg.select("row_id", F.expr(line).alias("line"), (F.col("__n") + 1).alias("vertex_count"))


def movement_lines(spark: SparkSession, location: str) -> DataFrame:
    """Geodesic line features from each moved well's old to its new position."""
    return build_movement_lines(build_movement_segments(build_diagnostics(load_sources(spark, location))))


def build_movement_relates(lines: DataFrame, diag: DataFrame) -> DataFrame:
    """Relate each line one-to-one to its old and new point features by row id.

    The point layers are the diagnostic table's ``old`` and ``new`` geometry
    layers; the relate fails the job if a row id matches more than one feature
    on either side.
    """
    old = geometry_layer(diag, "old").select("row_id", F.col("shape_x").alias("old_x"), F.col("shape_y").alias("old_y"))
    new = geometry_layer(diag, "new").select("row_id", F.col("shape_x").alias("new_x"), F.col("shape_y").alias("new_y"))
    rel = lines.select("row_id", "line").join(old, "row_id", "left").join(new, "row_id", "left")
    counts = rel.groupBy("row_id").agg(F.count(F.lit(1)).alias("__matches"))
    checked = rel.join(counts, "row_id").withColumn(
        "cardinality",
        F.expr("CASE WHEN __matches = 1 THEN 'one-to-one' "
               "ELSE raise_error(concat('row id related more than once: ', CAST(row_id AS STRING))) END"),
    )
    return checked.select(
        "row_id", "old_x", "old_y", "new_x", "new_y",
        F.expr("line[0].x = old_x AND line[0].y = old_y").alias("starts_at_old"),
        F.expr("element_at(line, -1).x = new_x AND element_at(line, -1).y = new_y").alias("ends_at_new"),
        "cardinality",
    )


def movement_relates(spark: SparkSession, location: str) -> DataFrame:
    """One-to-one relates from each movement line to its old and new points."""
    diag = materialize(build_diagnostics(load_sources(spark, location)))
    return build_movement_relates(build_movement_lines(build_movement_segments(diag)), diag)


def append_attributes(lines: DataFrame, diag: DataFrame) -> DataFrame:
    """Copy every non-spatial diagnostic column onto the movement lines by row id
    (one left join, in place of a per-row lookup)."""
    return lines.join(export_attributes(diag), "row_id", "left")


# Attributes that the diagnostic layers show beside the diagnoses; what is written has all.
SHOWN_ATTRIBUTES = (
    "permit_number", "legacy_permit_number", "related_permit_1", "job_type", "status", "issue_date", "completion_date",
    "owner_last", "well_use", "wcr_well_depth", "well_county", "cu_permit", "fluwid", "location_method", "contractor_name", "stn_id",
)


def shown(layer: DataFrame, *first: str) -> DataFrame:
    """``first``, the shown attributes and the diagnoses of a diagnostic layer."""
    return layer.select(*first, *SHOWN_ATTRIBUTES, *[c for c in DIAGNOSTIC_COLUMNS if not c.startswith("diag_shape_")])


def diagnostic_point_layers(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Publish the diagnostics as three point layers, at each permit's new, old and
    salvaged position; returns them with a ``layer`` column. A permit has the same
    ``row_id`` in each, and in the movement lines."""
    diag = materialize(build_diagnostics(load_sources(spark, location)).drop("cur_id"))
    names = {f"well_permit_{which}": which for which in ("new", "old", "salvage")}
    layers = replace_layers(spark, {name: geometry_layer(diag, which) for name, which in names.items()}, store_root)
    return reduce(DataFrame.unionByName, [
        shown(df.withColumn("layer", F.lit(names[name])), "layer", "row_id", "shape_x", "shape_y") for name, df in layers.items()])


def diagnostic_attribute_export(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Write every attribute of the well permit diagnostics, without points, for
    reporting tools; returns the export's main columns."""
    export = export_attributes(build_diagnostics(load_sources(spark, location))).drop("cur_id")
    return shown(replace_layers(spark, {"well_permit_export": export}, store_root)["well_permit_export"], "row_id")


def movement_line_layer(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Publish the movement lines with every diagnostic attribute."""
    diag = materialize(build_diagnostics(load_sources(spark, location)).drop("cur_id"))
    lines = append_attributes(build_movement_lines(build_movement_segments(diag)).drop("vertex_count"), diag)
    return shown(replace_layers(spark, {"well_permit_movement": lines}, store_root)["well_permit_movement"], "row_id", "line")
