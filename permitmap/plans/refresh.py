"""Refresh entry points: publish every layer from one read of the sources, report
what the original routing loses, and write layers in lookup-friendly layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.functions import coords as C
from permitmap.operators.ids import assign_row_ids
from permitmap.plans.erp import erp_layers, erp_projects, labelled_sites, legacy_losses
from permitmap.plans.inventory import build_well_inventory
from permitmap.plans.stations import applicants, build_reg_station
from permitmap.plans.well_permits import build_diagnostics, build_well_permit, export_attributes, permit_projects
from permitmap.sources.checkpoints import staged
from permitmap.sources.snapshot import INDEX, LayerStore
from permitmap.sources.tables import Sources, load_sources

PUBLISHED_LAYERS = (
    "erp_site", "erp_40a_4", "erp_62_330", "erp_40a_44", "erp_forestry",
    "reg_station", "well_inventory", "well_permit",
)

def publish_all_layers(src: Sources, store: LayerStore) -> str:
    """Build and publish the eight layers as one snapshot run; returns its id.

    The ERP master is written first and the four subsets are derived from the
    written master, so the master's joins run once. Every layer is checked
    against its declared widths while it is written; any failure leaves the run
    uncommitted and the previous snapshot current.
    """
    layers = {
        **erp_layers(src),
        "reg_station": build_reg_station(src),
        "well_inventory": build_well_inventory(src),
        "well_permit": build_well_permit(src),
    }
    return store.publish(layers)


# Tables that several layers, or several joins of one layer, read.
SHARED_TABLES = ("reg_proj", "prty_role", "cmplnc_item", "stn", "proj_stn")


def layer_counts(store: LayerStore, run_id: str) -> DataFrame:
    """Row count of every published layer of a run, read back from its files."""
    parts = [
        store.read(name, run_id).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
        for name in PUBLISHED_LAYERS
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_all_layers(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Refresh every published point layer from one consistent read of the
    sources and report each layer's row count.

    Tables that the layers join several times are read once, into copies that all layers
    share, so extracts that are replaced meanwhile cannot mix."""
    store = LayerStore(spark, store_root)
    src = load_sources(spark, location)
    with staged({name: src[name] for name in SHARED_TABLES}) as copies:
        for name, copy in copies.items():
            src = src.with_table(name, copy)
        run = publish_all_layers(src, store)
    return layer_counts(store, run)


def build_legacy_routing_losses(src: Sources) -> DataFrame:
    """Rows of the ERP, station and well permit layers that the original routing
    drops, with the reason and the raw ordinates they were routed on.

    Parties, compliance items and allocations only multiply the layers' rows, so sites and
    stations are looked up without them."""
    route = F.expr(C.route_sql("coalesce(format_label, 'DMS')", "long_no", "lat_no", C.ENVELOPES))
    erp = labelled_sites(src).join(erp_projects(src).select("cur_id"), "cur_id", "left_semi").withColumn("route", route)
    dropped = F.when(F.col("route") == C.UTM, F.lit("utm_bound")).when(
        legacy_losses(erp, null_format_rule=True) & F.col("route").isNull(), F.lit("null_format"))
    sites = erp.select(
        F.lit("erp_site").alias("layer"), dropped.alias("reason"),
        F.col("site_id").alias("source_id"), F.col("long_no").alias("raw_longitude"),
        F.col("lat_no").alias("raw_latitude")).where("reason IS NOT NULL")
    shown = (src["proj_stn"].select("cur_id", "stn_id").join(applicants(src).select("cur_id"), "cur_id", "left_semi")
             .join(src["reg_proj"].select("cur_id"), "cur_id", "left_semi"))
    original = F.expr(C.route_sql("format_label", "org_long_no", "org_lat_no", C.ENVELOPES))
    stations = src.codebook().decode(src["stn"].select("stn_id", "org_long_no", "org_lat_no", "crdnt_cd"), labels={"crdnt_cd": "format_label"})
    stations = stations.where(original == C.UTM).join(shown, "stn_id", "left_semi").select(
        F.lit("reg_station").alias("layer"), F.lit("utm_bound").alias("reason"),
        F.col("stn_id").alias("source_id"), F.col("org_long_no").alias("raw_longitude"),
        F.col("org_lat_no").alias("raw_latitude"))
    permits = permit_projects(src).where(F.col("route") == C.UTM).select(
        F.lit("well_permit").alias("layer"), F.lit("utm_bound").alias("reason"),
        F.col("stn_id").alias("source_id"), F.col("diag_raw_longitude").alias("raw_longitude"),
        F.col("diag_raw_latitude").alias("raw_latitude"))
    return sites.unionByName(stations).unionByName(permits).distinct()


def legacy_routing_losses(spark: SparkSession, location: str) -> DataFrame:
    """Rows the original routing silently drops from the ERP, station and well
    permit layers."""
    return build_legacy_routing_losses(load_sources(spark, location))


def object_id_assignment(spark: SparkSession, location: str) -> DataFrame:
    """A unique integer object id for every ERP site row, as a refresh assigns."""
    sites = load_sources(spark, location)["proj_site"].select("site_id")
    return assign_row_ids(sites)


def key_sorted_layout(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Publish the layers that staff search by key, and report how well lookups skip files.

    One row per layer and lookup column: its distinct values, the layer's files, and how
    many of these hold a value on average and at most. The layers are sorted by their first
    key; an index finds the files for the others.
    """
    src = load_sources(spark, location)
    store = LayerStore(spark, store_root)
    run = store.publish({"well_inventory": build_well_inventory(src), "well_permit": build_well_permit(src),
                         "well_permit_export": export_attributes(build_diagnostics(src)).drop("cur_id")})
    reports = []
    for layer in ("well_inventory", "well_permit", "well_permit_export"):
        index = store.read(f"{layer}{INDEX}", run)
        files = index.groupBy("name", "value").agg(F.count("file").alias("n"))
        reports.append(files.groupBy("name").agg(
            F.count(F.lit(1)).alias("distinct_values"), F.lit(len(store.read(layer, run).inputFiles())).alias("files"),
            F.avg("n").alias("files_per_value"), F.max("n").alias("most_files"),
        ).select(F.lit(layer).alias("layer"), F.col("name").alias("key"), "distinct_values", "files", "files_per_value", "most_files"))
    return reduce(DataFrame.unionByName, reports)
