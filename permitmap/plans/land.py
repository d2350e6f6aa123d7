"""Land-management project areas: migration into their new layer and checks of coded values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.operators.migrate import (
    DOMAINS,
    PROJECT_FIELD_DOMAINS,
    REGION_SUBTYPES,
    check_domains,
    check_subtype_domains,
    copy_with_field_map,
)
from permitmap.sources.snapshot import replace_layers


def renamed_areas(areas: DataFrame) -> DataFrame:
    """Every project area under the new field names; empty strings become NULL."""
    text = {name for name, kind in areas.dtypes if kind == "string"}
    filled = areas.select([F.expr(f"nullif(`{c}`, '')").alias(c) if c in text else F.col(c) for c in areas.columns])
    return copy_with_field_map(filled, keep=("area_id", "shape"))


def build_land_projects(areas: DataFrame, tracts: DataFrame) -> DataFrame:
    """Every project area under the new field names, with the names of the fields whose
    value the new layer's domains do not allow (``invalid_fields``, NULL if none).

    Empty strings become NULL, which every domain allows. A tract must be listed for the
    area's own region.
    """
    renamed = renamed_areas(areas)
    listed = tracts.select("Region", "Tract").distinct().withColumn("__listed", F.lit(True))
    rows = renamed.join(listed, ["Region", "Tract"], "left")
    invalid = {
        "Region": ~F.col("Region").isin(*REGION_SUBTYPES),
        "Tract": F.col("Tract").isNotNull() & F.col("__listed").isNull(),
        **{field: ~F.col(field).isin(*DOMAINS[domain]) for field, domain in PROJECT_FIELD_DOMAINS.items()},
    }
    names = F.concat_ws(",", *[F.when(wrong, F.lit(field)) for field, wrong in invalid.items()])
    fields = [c for c in renamed.columns if c not in ("area_id", "shape")]
    return rows.select("area_id", *fields, "shape", F.nullif(names, F.lit("")).alias("invalid_fields"))


def land_project_migration(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Write the project areas to their new layer; returns it as published."""
    areas, tracts = (spark.read.parquet(f"{location}/{table}.parquet") for table in ("land_area", "land_tract"))
    return replace_layers(spark, {"land_project": build_land_projects(areas, tracts)}, store_root)["land_project"]


def field_map_copy(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Copy the project areas as they are, shape included, to a layer with the new field
    names; returns it as published."""
    copied = copy_with_field_map(spark.read.parquet(f"{location}/land_area.parquet"), keep=("area_id", "shape"))
    return replace_layers(spark, {"land_project_copy": copied}, store_root)["land_project_copy"]


def domain_check(spark: SparkSession, location: str) -> DataFrame:
    """One row per project area and field whose value the field's domain does not list."""
    return check_domains(renamed_areas(spark.read.parquet(f"{location}/land_area.parquet")), "area_id")


def subtype_domain_check(spark: SparkSession, location: str) -> DataFrame:
    """The project areas whose tract is not listed for their own region."""
    areas, tracts = (spark.read.parquet(f"{location}/{table}.parquet") for table in ("land_area", "land_tract"))
    return check_subtype_domains(renamed_areas(areas), "area_id", "Region", "Tract", tracts.select("Region", "Tract"))
