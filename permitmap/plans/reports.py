"""Data-quality and planning reports over the permitting extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.functions.codes import with_permit_number_parts
from permitmap.operators.cleanse import SENTINEL_FLOOR
from permitmap.operators.graph import connected_components
from permitmap.operators.relational import skew_safe_join
from permitmap.plans.coordinates import points_in_basins
from permitmap.sources import layers as L
from permitmap.sources.tables import Sources, load_sources


def permit_number_parts(spark: SparkSession, location: str) -> DataFrame:
    """Split every project's permit number into type, county, official number and
    sequence; a part wider than 8 characters fails the job."""
    proj = load_sources(spark, location)["reg_proj"].select("cur_id", "full_app_no")
    return with_permit_number_parts(proj, "full_app_no")


# Coded columns of each source table; every one points at the code dictionary.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "reg_proj": ("proj_stg_cd", "proj_rcmmd_cd", "fac_rule_id", "prmry_cnty_id", "proj_use_tp_cd",
                 "proj_use_sub_1_tp_cd", "app_tp_cd", "well_use_cd", "grout_ln_tp_cd",
                 "well_constr_mthd_cd", "dep_lic_no", "wp_crdnt_cd"),
    "proj_site": ("crdnt_cd",),
    "prty_role": ("prty_role_tp_cd",),
    "cmplnc_item": ("cmplnc_item_tp_cd", "item_stg_cd"),
    "stn": ("stn_tp_cd", "stn_stts_cd", "crdnt_cd", "mthd_dtrmn_cd", "cnty_id"),
    "proj_stn": ("srce_tp_cd", "mon_well_tp_cd", "acct_mthd_tp_cd"),
    "proj_alloc": ("use_lvl_1_tp_cd", "use_lvl_2_tp_cd", "use_lvl_3_tp_cd", "use_lvl_4_tp_cd"),
}


def build_undecoded_codes(src: Sources) -> DataFrame:
    """One row per (table, column, code) whose code is not in the dictionary,
    with the number of rows carrying it.

    Each table is unpivoted to (column, code) pairs in one projection, codes in
    the dictionary are removed by a broadcast anti-join, and the counts are
    partially aggregated before the only shuffle.
    """
    book = src.codebook()
    pairs = []
    for table, cols in CODE_COLUMNS.items():
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        pairs.append(src[table].selectExpr(
            f"'{table}' AS table_name", f"stack({len(cols)}, {stack}) AS (column_name, code)"))
    codes = reduce(DataFrame.unionByName, pairs).where(F.col("code").isNotNull())
    known = book.codes.select("tp_id")
    known = F.broadcast(known) if book.small else known
    unknown = codes.join(known, codes["code"] == known["tp_id"], "left_anti")
    return unknown.groupBy("table_name", "column_name", "code").agg(F.count(F.lit(1)).alias("rows"))


def undecoded_codes(spark: SparkSession, location: str) -> DataFrame:
    """Coded values with no dictionary entry, which decode to NULL in the layers."""
    return build_undecoded_codes(load_sources(spark, location, cleaned=False))


# Date columns the ERP layer publishes, and the id that identifies their row.
SENTINEL_COLUMNS: dict[str, tuple[str, tuple[str, ...]]] = {
    "reg_proj": ("cur_id", ("expir_dt", "dcsn_dt")),
    "cmplnc_item": ("cmplnc_item_id", ("revw_due_dt",)),
}


def sentinel_dates_report(spark: SparkSession, location: str) -> DataFrame:
    """Placeholder dates before year 100 that the ERP layer blanks, with their row."""
    src = load_sources(spark, location, cleaned=False)
    parts = []
    for table, (key, cols) in SENTINEL_COLUMNS.items():
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            src[table].selectExpr(f"'{table}' AS table_name", f"`{key}` AS row_id",
                                  f"stack({len(cols)}, {stack}) AS (column_name, value)")
            .where(f"value < TIMESTAMP_NTZ '{SENTINEL_FLOOR}'")
        )
    return reduce(DataFrame.unionByName, parts)


def build_width_violations(src: Sources) -> DataFrame:
    """Every (layer row, column) whose value is wider than the layer declares, or does not
    fit the declared type.

    The layers are built as a refresh builds them, but without the checks that fail
    it. Rows are named by project number, station, inventory or permit number. The ERP
    subsets repeat columns of the master, so its report covers them.
    """
    from permitmap.plans.erp import build_erp_site
    from permitmap.plans.inventory import build_well_inventory
    from permitmap.plans.stations import build_reg_station
    from permitmap.plans.well_permits import build_well_permit

    reports = [
        L.width_violations(build_erp_site(src, check_widths=False), L.ERP_SITE, "project_number"),
        L.width_violations(build_reg_station(src, check_widths=False), L.REG_STATION, "station_id"),
        L.width_violations(build_well_inventory(src, check_widths=False), L.WELL_INVENTORY, "wi_id"),
        L.width_violations(build_well_permit(src, check_widths=False), L.WELL_PERMIT, "permit_number"),
    ]
    return reduce(DataFrame.unionByName, reports).distinct()


def width_violations(spark: SparkSession, location: str) -> DataFrame:
    """Values that do not fit the declared width or type of their layer, per row and column."""
    return build_width_violations(load_sources(spark, location))


def allocation_quantiles_by_use(spark: SparkSession, location: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile yearly allocation per primary water use.

    Percentiles come from mergeable per-partition sketches (rank error
    ``1/accuracy`` of the count); a water use holding most of the rows is
    summarised on every task before its sketches meet.
    """
    src = load_sources(spark, location)
    alloc = src["proj_alloc"].select("use_lvl_1_tp_cd", "alloc_qty").where(F.col("alloc_qty").isNotNull())
    alloc = src.codebook().decode(alloc, labels={"use_lvl_1_tp_cd": "water_use"})
    qs = [0.5, 0.9]
    agg = alloc.groupBy("water_use").agg(
        F.percentile_approx("alloc_qty", qs, accuracy).alias("v"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "water_use", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"), "v", "rows",
    ).select("water_use", "q", F.col("v")[F.col("i")].alias("alloc_qty"), "rows")


def basin_allocation_totals(spark: SparkSession, location: str) -> DataFrame:
    """Permitted allocations by river basin, year and primary water use.

    Repeated rows of an allocation count once. An allocation counts in every basin that
    contains its station, or under a NULL basin if there is none. Allocations are summed
    per station before they meet the basins, so a large wellfield is a few rows there.
    """
    src = load_sources(spark, location)
    alloc = src["proj_alloc"].select("alloc_id", "stn_id", "alloc_yr", "use_lvl_1_tp_cd", "alloc_qty").dropDuplicates(["alloc_id"])
    alloc = src.codebook().decode(alloc, labels={"use_lvl_1_tp_cd": "water_use"})
    sums = alloc.groupBy("stn_id", "alloc_yr", "water_use").agg(
        F.count(F.lit(1)).alias("allocations"), F.sum("alloc_qty").alias("allocation_gpd"))
    places = points_in_basins(spark, location).select("stn_id", "basin_id").join(src["basins"].select("basin_id", "basin_nm"), "basin_id")
    return sums.join(places, "stn_id", "left").groupBy("basin_id", "basin_nm", "alloc_yr", "water_use").agg(
        F.sum("allocations").alias("allocations"), F.count("stn_id").alias("stations"), F.sum("allocation_gpd").alias("allocation_gpd"))


def build_related_permit_groups(src: Sources) -> DataFrame:
    """Permit families: projects linked directly or transitively by related-permit
    and use-permit references to other existing projects."""
    proj = src["reg_proj"].select("cur_id", "rltd_cur_id", "cup_cur_id")
    ids = proj.select(F.col("cur_id").alias("ref"))
    refs = proj.select("cur_id", F.col("rltd_cur_id").alias("ref")).unionByName(
        proj.select("cur_id", F.col("cup_cur_id").alias("ref")))
    edges = refs.join(ids, "ref", "left_semi").select(F.col("cur_id").alias("src"), F.col("ref").alias("dst"))
    comps = connected_components(edges)
    labelled = proj.select("cur_id").join(comps.withColumnRenamed("node", "cur_id"), "cur_id", "left").select(
        "cur_id", F.coalesce("component", "cur_id").alias("group_id"))
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    # one family may hold a large share of all projects
    return skew_safe_join(labelled, sizes, "group_id").select("cur_id", "group_id", "group_size")


def related_permit_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group projects into permit families and give each its size."""
    return build_related_permit_groups(load_sources(spark, location))
